"""Licence signature rules in priority order. See `signatures.txt` for the rules and their syntax."""

from functools import cache
from importlib.resources import files
from typing import NamedTuple


class Signature(NamedTuple):
    """A licence matching rule. Rules without a `label` only suppress others. Matches of `base` rules are always reported."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    confidence: float
    base: bool = False


BASE_SIGNATURES = (
    Signature("mit", ("license",), "under the mit license", 0.9, base=True),
    Signature("apache-2", ("apache",), "apache license version 2", 0.9, base=True),
    Signature("cc-by-nc", ("nc",), "cc by nc", 0.9, base=True),
)


@cache
def default_signatures() -> tuple[Signature, ...]:
    """Return all rules in descending priority. Base rules come after other rules of equal or higher confidence."""
    rules, confidence = [], 0.0
    for line in (
        files(__package__)
        .joinpath("signatures.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if line.startswith("["):
            confidence = float(line[1 : line.index("]")])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            rules.append(
                Signature(
                    None if label == "-" else label,
                    tuple(keywords.split(",")),
                    pattern,
                    confidence,
                )
            )
    return tuple(
        sorted(
            [*rules, *BASE_SIGNATURES],
            key=lambda rule: (rule.label is not None, -rule.confidence),
        )
    )
