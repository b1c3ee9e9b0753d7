"""Operators of a pipeline that prepares text for training language models.

Each module holds one operator and the query that applies it to a whole table:
quality rules, a quality classifier, near-duplicate search, source mixing,
tokenization, token files, token counts, vector search, hard negatives, page
text, URL rules, secrets and shared beginnings of conversations.
Nothing else in the package depends on this subpackage.
"""
