"""Personal data: patterns propose spans, checksums confirm them, context words adjust their score.

Kinds with a checksum or an unmistakable form (e-mail and IP addresses, card
and international phone numbers, IBANs) count wherever they stand. Forms that
other numbers share, such as a national phone number, start below the
threshold and count only next to a word that names them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from towerreach.llm.spans import scan_texts

#: Lengths of IBANs by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28,
    "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28,
    "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24,
    "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26,
    "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn check, as payment card numbers do."""
    total = sum(map(int, digits[-1::-2])) + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return total % 10 == 0


def iban(text: str) -> bool:
    """Whether letters and digits have their country's length and pass the mod-97 check."""
    return IBAN_LENGTHS.get(text[:2]) == len(text) and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def _address(text: str) -> bool:
    parts = [p.lstrip("0") or "0" for p in text.split(".")]
    return len(parts) == 4 and all(len(p) < 4 and int(p) <= 255 for p in parts)


def _iban_pattern() -> str:
    """A group with a country's code and exactly its number of characters, tried at every place."""
    countries = "|".join(rf"{code}[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for code, length in IBAN_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({countries})(?![A-Za-z0-9]))"


class Rule(NamedTuple):
    kind: str
    pattern: re.Pattern
    """Proposes spans: its last group, or the match if there is none."""
    valid: Callable[[str], bool]
    needs: str
    """A pattern matches only in texts that have one of these characters."""
    score: float = 1.0
    context: re.Pattern | None = None


# A run of the characters before "@" (or of digits) is taken whole, whether the rest
# follows or not. That finds the same spans as trying at each character, in linear time.
RULES = (
    Rule("email", re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"), lambda t: "@" in t, "@"),
    Rule("ip", re.compile(r"[0-9]++(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"), _address, "."),
    Rule("card", re.compile(r"[0-9](?:[\x20-]?[0-9])+"), _card, ""),
    Rule("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda t: 10 <= len(_digits(t)) <= 15, "+"),
    Rule("iban", re.compile(_iban_pattern()), lambda t: iban(t.replace(" ", "")), ""),
    Rule("local_phone", re.compile(r"(?<![0-9+()-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])"), lambda t: True, "", 0.4, re.compile(r"\b(phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b", re.I)),
    Rule("national_id", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), lambda t: t[:3] not in ("000", "666") and t[0] != "9" and t[4:6] != "00" and t[7:] != "0000", "", 0.4, re.compile(r"\b(ssn|social security|national id)\b", re.I)),
)
BASE_KINDS = ("email", "ip", "card", "phone")
_DIGIT = re.compile(r"[0-9]")


def find_personal_data(text: str, threshold: float = 0.5, reach: int = 40, bonus: float = 0.4) -> list[tuple]:
    """Kind, start, end and score of each span of personal data in a text.

    A context word within ``reach`` characters adds ``bonus`` to the score.
    Where kinds overlap, the base kinds stay as they are and others give way.
    """
    found: list[tuple] = []
    has_digit = _DIGIT.search(text) is not None
    for rule in RULES:
        if rule.needs not in text or not (has_digit or rule.kind == "email"):
            continue
        base = rule.kind in BASE_KINDS
        for match in rule.pattern.finditer(text):
            if not rule.valid(match[rule.pattern.groups]):
                continue
            start, end = match.span(rule.pattern.groups)
            score = rule.score
            if rule.context and rule.context.search(text, max(0, start - reach), end + reach):
                score += bonus
            if score >= threshold and (base or not any(s < end and start < e for _, s, e, _ in found)):
                found.append((rule.kind, start, end, min(score, 1.0)))
    return found


def scan_personal_data(documents: DataFrame, threshold: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """``row`` (a struct of the columns ``keep``, by default all) and ``spans`` for each document.

    A null or empty text has no spans. Rows do not affect each other, so
    repeated rows and rows without ``doc_id`` give their own results.
    """
    return scan_texts(documents, lambda texts: [find_personal_data(t, threshold) for t in texts], keep or documents.columns)
