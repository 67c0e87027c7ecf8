"""Column expressions over raw log text (see :mod:`logloom.functions.text`)."""
