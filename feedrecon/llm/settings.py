"""Production settings shared by the predefined queries and the corpus pipeline."""

from feedrecon.llm.mixing import Mixture

N_SHARDS = 256

ARCHIVE_VOCABULARY = "word_bpe_49k.json"
ARCHIVE_END_ID = 1

PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
SEQUENCE_TOKENS = 2048

# Minimum fraction of a text's n-grams covered by one trained language, or else by all combined.
# Held-out texts in a trained language score 0.58 or more; other languages in the same script
# score about 0.4.
MIN_LANGUAGE_SCORE = 0.5
MIN_JOINT_LANGUAGE_SCORE = 0.9
MIN_QUALITY_SCORE = 0.7

# Each source's target weight is the square root of its size, which downweights dominant sources.
MIXTURE = Mixture(temperature=2.0, epochs=1.0)

# Use every 50th vector as a query.
QUERY_STRIDE = 50
VECTOR_SCALE = 256
N_MATCHES = 5
