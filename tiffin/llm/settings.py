"""Production settings shared by the corpus queries and the corpus pipeline."""

from __future__ import annotations

from tiffin.llm.url_rules import HostRule

TOKEN_FILE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"

# Weights at the start, middle and end of training, assigned to sources round-robin. They average 5,
# 2 and 1: the first decays, the second peaks halfway, and the third ramps up at the end.
SOURCE_SCHEDULES = ((7, 5, 3), (1, 3, 1), (0.5, 0.5, 2.5))

HOST_RULES = (
    HostRule("allow", "com"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
    HostRule("block", "net", "/es/"),
    HostRule("block", "net", "/fr/"),
)
