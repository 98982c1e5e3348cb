"""Synthetic training data for the default tagger, for users without annotated texts of their own.

Names are random syllables, so the tagger can only learn them from context. Person names and non-PII names appear
in the same neutral sentences, where only other mentions in the same text can distinguish them.
"""

import random
import re
import string
from collections.abc import Iterator

from shelfline.llm.pii.patterns import Span

_NAME_TEMPLATES = """
Mr. {last}|Mr {last}|Mrs. {last}|Mrs {full}|Ms. {last}|Ms {full}|Miss {last}|Dr. {last}|Dr {last}|Dr. {full}
Mr. {full}|Mrs. {full}|Prof. {last}|Professor {full}|My name is {full}|my name is {first}|Her name is {full}
his name is {first}|Dear {first},|Dear {full},|Regards, {full}|Sincerely, {full}|Name: {full}|Author: {full}
Patient: {full}|Customer: {full}|Signed by {full}|Written by {full}|Please contact {full}|{full} <{address}>
Herr {last}|Frau {last}|Herrn {full}|Frau {full}|Mein Name ist {full}|Ich heiße {full}|Monsieur {last}
Madame {full}|Mme {last}|Je m'appelle {full}|Nom: {full}|Señor {last}|Señora {full}|Sr. {last}|Sra. {last}
Me llamo {full}|Nombre: {full}|write to {address}
"""
_IDENTIFIER_TEMPLATES = """
account number {number}|Account: {number}|customer id {code}|passport {code}|passport number {code}|SSN {ssn}
SSN: {ssn}|{ssn}|IBAN {iban}|{iban}|card {long_number}|{long_number}|{long_number}|{grouped_number}|Tel: {phone}
phone {phone}|call {phone}|{phone}|Telefon: {phone}|Kontonummer {number}|téléphone {phone}|teléfono {phone}
username: {handle}|user = {handle}|login: {handle}|password: {password}|password = "{password}"|Passwort: {password}
password is {password}|pwd={password}|mot de passe: {password}|contraseña: {password}|token = "{key}"|token: {key}
api_key = "{key}"|API_KEY={key}|secret: {key}|secret_key = '{key}'|access_token={key}|Bearer {key}|{prefixed_key}
"""
_NON_PII_TEMPLATES = """
in {year}|{small} items|page {small}|version {small}.{small}|from {year} to {year}|{year}-{month}-{month}|Dear {team},
{year}-{year}|about {amount} people|costs ${amount}|{small},{hundreds},{hundreds}|Note: {word}|Title: {thing}
Source: {thing} {thing}|size = {small}|mode = "{word}"|color: {word}|{word}: {thing}|{word} = {word}|model {model}
{model}|caused by {thing}|This is {thing}|Das ist {thing}|the {thing} {thing} {thing}|{acronym}|the name of {thing}
{acronym} {thing}, {thing} {small}.{small}|see https://{word}.org/{word}|ISBN {isbn}|commit {hash}|sha256: {hash}
Figure {small}|{small} {small} {hundreds}|{year} {year} {year}|call {thing}|contact {team}|the number {small}
it went by. {thing}|so it is. {thing}|so ist. {thing}|{word} by. {thing}|Is. {thing}
"""
_FUNCTION_WORDS = """
the of and to in is was are be it that this for with as on at by from a an or not said has der die das und ist den
des dem mit von zu für auf im ein eine nicht als le la les de du et un une est que qui pour dans par pas sur avec
el los las y en del se con por para no una su al es
""".split()
_PLACEHOLDER_LABELS = {
    **dict.fromkeys(["first", "last", "full", "folded_name", "shouted_name"], "name"),
    **dict.fromkeys(
        "number code ssn iban long_number grouped_number phone handle".split(),
        "identifier",
    ),
    **dict.fromkeys(["password", "key", "prefixed_key"], "secret"),
}


def generate_seed_examples(
    count: int = 500, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic texts with the spans of their names, identifiers and secrets."""
    rng = random.Random(seed)
    name_templates, identifier_templates, non_pii_templates = (
        re.split(r"[|\n]", t.strip())
        for t in (_NAME_TEMPLATES, _IDENTIFIER_TEMPLATES, _NON_PII_TEMPLATES)
    )
    for _ in range(count):
        phrases = (
            rng.choices(non_pii_templates, k=3)
            + rng.choices(identifier_templates, k=2)
            + ["{thing}"] * 2
        )
        phrases += rng.choices(
            ["{place}", "{place}", "{place}", "{shouted_place}"],
            k=rng.choice([0, 2, 3, 4, 8, 16]),
        )
        repeated_place = " ".join(["{place}"] * rng.randint(3, 10))
        if rng.random() < 0.1:
            phrases.append(repeated_place)
        if rng.random() < 0.8:
            name_template = rng.choice(name_templates)
            used_placeholders = [
                placeholder
                for placeholder in ("{first}", "{last}")
                if placeholder in name_template
            ]
            mentions = used_placeholders or [
                "{first}",
                "{last}",
                "{last}",
                "{full}",
                "{shouted_name}",
            ]
            phrases += [
                name_template,
                *rng.choices(mentions, k=rng.choice([0, 1, 2, 3, 6])),
            ]
        rng.shuffle(phrases)
        yield _fill_template(
            "".join(_random_sentence(rng, phrase) for phrase in phrases), rng
        )


def _random_sentence(rng: random.Random, phrase: str) -> str:
    def random_filler_words() -> list[str]:
        words = (
            rng.choice(_FUNCTION_WORDS) if rng.random() < 0.5 else _random_word(rng)
            for _ in range(rng.randint(0, 4))
        )
        return [word + "," * (rng.random() < 0.1) for word in words]

    before, after = random_filler_words(), random_filler_words()
    before[:1] = [word.capitalize() for word in before[:1]]
    if rng.random() < 0.15:
        noise = rng.choice(["", "!!", " |", "***"])
        apply_case = rng.choice([str, str.upper])
        before, after = (
            [apply_case(word) + noise for word in words] for words in (before, after)
        )
    return " ".join([*before, phrase, *after]) + rng.choice([". ", ". ", ".\n", "\n"])


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bcdfghklmnprstvz") + rng.choice("aeiouéü")
        for _ in range(rng.randint(2, 4))
    )


def _fill_template(template: str, rng: random.Random) -> tuple[str, list[Span]]:
    def random_digits(*lengths: int, sep: str = "") -> str:
        return sep.join(
            "".join(rng.choices(string.digits, k=length)) for length in lengths
        )

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    first, last, place = (_random_word(rng).capitalize() for _ in range(3))
    uppercase = string.ascii_uppercase
    hexadecimal = "0123456789abcdef"
    alphanumeric = string.ascii_letters + string.digits
    email_name_parts = iter([first.lower(), last.lower()])
    value_generators = {
        "first": lambda: first,
        "last": lambda: last,
        "full": lambda: f"{first} {last}",
        "folded_name": lambda: next(email_name_parts),
        "shouted_name": last.upper,
        "number": lambda: random_digits(rng.randint(6, 12)),
        "code": lambda: random_string(uppercase, 1, 2)
        + random_digits(rng.randint(6, 8)),
        "ssn": lambda: random_digits(3, 2, 4, sep="-"),
        "iban": lambda: random_string(uppercase, 2, 2)
        + random_digits(rng.randint(18, 22)),
        "long_number": lambda: random_digits(rng.randint(13, 19)),
        "grouped_number": lambda: random_digits(4, 4, 4, 4, sep="-"),
        "phone": lambda: random_digits(3, 3, 4, sep="-"),
        "handle": lambda: _random_word(rng) + random_digits(rng.randint(0, 3)),
        "password": lambda: rng.choice(
            [
                _random_word(rng) + random_digits(rng.randint(0, 4)),
                random_string(alphanumeric, 8, 16),
            ]
        ),
        "key": lambda: random_string(rng.choice([hexadecimal, alphanumeric]), 20, 48),
        "prefixed_key": lambda: f"{random_string(string.ascii_lowercase, 2, 4)}_{random_string(alphanumeric, 24, 40)}",
        "place": lambda: place,
        "shouted_place": place.upper,
        "thing": lambda: _random_word(rng).capitalize(),
        "word": lambda: _random_word(rng),
        "team": lambda: rng.choice(["Team", "Support", "Reader"]),
        "acronym": lambda: random_string(uppercase, 1, 5),
        "model": lambda: random_string(
            rng.choice([uppercase, string.ascii_lowercase]), 1, 4
        )
        + random_digits(rng.randint(1, 4)),
        "year": lambda: str(rng.randint(1700, 2040)),
        "month": lambda: f"{rng.randint(1, 12):02}",
        "small": lambda: str(rng.randint(0, 30)),
        "hundreds": lambda: random_digits(3),
        "amount": lambda: random_digits(rng.randint(3, 9)),
        "isbn": lambda: random_digits(13),
        "hash": lambda: random_string(hexadecimal, 32, 64),
    }
    text, spans = "", []
    template = template.replace("{address}", "{folded_name}.{folded_name}@{word}.org")
    for literal, placeholder, _, _ in string.Formatter().parse(template):
        text += literal
        value = value_generators[placeholder]() if placeholder else ""
        if placeholder in _PLACEHOLDER_LABELS:
            spans.append(
                Span(
                    _PLACEHOLDER_LABELS[placeholder], len(text), len(text) + len(value)
                )
            )
        text += value
    return text, spans
