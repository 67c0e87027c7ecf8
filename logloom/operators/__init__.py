"""DataFrame-to-DataFrame operators: reports, sessions, errors, activity, anonymisation,
estimates, graph components, rating statistics, ALS and the latest-rating upsert."""
