"""Corpus preparation for language-model training.

Operators over a table of texts: near-duplicate groups by 64-bit fingerprints,
boilerplate lines, licence notices, toxicity scores, token files, quality
rules, repeated passages, benchmark leaks, languages, source mixing, similar sets
of shingles, hard negatives and the prefix trie of conversations.
`queries` applies them to the stored tables with production settings.
"""
