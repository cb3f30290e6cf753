"""Readers and writers: declared-schema table loading, CSV with a null sentinel,
keyed artifact tables stored under the session's shared checkpoint folder."""
