"""Operators for preparing large text corpora: licence scans, fingerprints,
language identification, quality filtering, near-duplicate removal, language
model scores, URL filters, token counts, subword encoding and benchmark
decontamination. Nothing else in the library imports this package."""
