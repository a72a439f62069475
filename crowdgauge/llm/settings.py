"""Configuration for the built-in corpus queries and the corpus pipeline."""

from crowdgauge.llm.url_filter import ALLOW, BLOCK, UrlRule

TOKENIZER_FILENAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 1024

NOISE_DOMAIN = "noise"
DOMAIN_WEIGHTS = {"en": 0.47, "de": 0.17, "fr": 0.17, "es": 0.15, NOISE_DOMAIN: 0.04}
MAX_DOMAIN_EXAMPLES = 50_000

# Most pages matching a rule are blocked, so a 0.5 threshold would block URLs with no known words.
URL_BLOCK_THRESHOLD = 0.9
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
