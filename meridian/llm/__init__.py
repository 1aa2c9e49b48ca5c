"""Jobs that prepare a text corpus for training language models.

Each module holds one operator with a general interface and the thin job that applies it to the
``documents``, ``pages``, ``labels`` and ``benchmark`` tables of a data folder.
"""
