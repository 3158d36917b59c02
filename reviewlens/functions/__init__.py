"""Column expressions shared by the jobs (all JVM-side except the report number formatter)."""

from reviewlens.functions.text import (
    fold,
    fold_city,
    words,
    strip_whitespace,
    is_blank,
    mailbox_address,
    decimal_text,
)

__all__ = ["fold", "fold_city", "words", "strip_whitespace", "is_blank", "mailbox_address", "decimal_text"]
