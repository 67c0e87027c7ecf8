"""What the operators on conversations share: a digest of a turn, which also orders equal turns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Order of a conversation's turns. Rows with the same turn number go by role, then by digest.
TURN_ORDER = ("turn", "role", "digest")


def turn_digest() -> Column:
    """128 bits of ``role`` and ``text``, neither of them null."""
    return F.unhex(F.md5(F.concat_ws(":", F.char_length("role"), "role", "text")))
