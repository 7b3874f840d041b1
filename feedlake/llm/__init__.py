"""Preparation of text corpora for language-model training: scoring,
filtering, deduplication, tokenisation, archiving and sharding.

Every operator takes DataFrames with the names of the columns it reads, so
extra columns of any name pass through untouched."""
