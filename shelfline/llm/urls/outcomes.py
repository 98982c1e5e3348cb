"""Content-based heuristics for labelling pages as good or bad in unlabelled crawls."""

from pyspark.sql import Column
from pyspark.sql.functions import array, exists, length, regexp_replace, try_divide

# Words that are typical of gambling, adult and pharmacy spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "escorts",
    "jackpot",
    "payday",
    "porn",
    "viagra",
    "xxx",
)

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,10};"
)


def is_low_quality_page(
    html: Column,
    min_words: int = 20,
    max_symbol_ratio: float = 0.08,
    max_uppercase_ratio: float = 0.4,
) -> Column:
    """Flag pages whose visible text is too short, has too many symbols or uppercase letters, or contains a spam word.

    Returns null for null HTML. Individual labels are noisy and are meant to be aggregated into a rate per host.
    """

    def char_ratio(text: Column, char_class: str) -> Column:
        return 1 - try_divide(
            length(regexp_replace(text, f"[{char_class}]++", "")), length(text)
        )

    def is_low_quality_text(text: Column) -> Column:
        return (
            ~text.rlike(rf"^(?:\s*+\S++){{{min_words}}}")
            | (char_ratio(text, "#*$%&|<>!") > max_symbol_ratio)
            | (char_ratio(text, r"\p{Lu}") > max_uppercase_ratio)
            | text.rlike(rf"(?i)(?<!\p{{L}})(?:{'|'.join(SPAM_WORDS)})(?!\p{{L}})")
        )

    # Bind the text to a lambda argument so that markup is stripped only once for all four checks.
    return exists(
        array(regexp_replace(html, _MARKUP_PATTERN, " ")), is_low_quality_text
    )
