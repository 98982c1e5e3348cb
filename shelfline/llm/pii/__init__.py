"""PII detection and redaction using patterns and a skip-chain conditional random field (CRF)."""
