"""Operations on large text corpora: tokenization, near-duplicates, fingerprints, language, secrets,
web captures, source mixing and vector search."""
