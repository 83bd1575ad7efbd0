"""Operations for preparing language-model training data: searching, cleaning,
deduplicating, scoring, mixing, sharding and tokenizing large text tables.

Every operator takes and returns DataFrames. Texts are split into words at
runs of ASCII white space (space and the characters tab to carriage return).
"""
