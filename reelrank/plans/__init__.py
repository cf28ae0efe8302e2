"""End-to-end jobs. Each job takes a session and the folder holding the raw tables and returns
a DataFrame; the ``*_SQL`` constants beside them state the same result in portable SQL over
views named after the tables, for testing against another engine."""
