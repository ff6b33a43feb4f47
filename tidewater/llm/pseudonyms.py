"""Replace personal data by pseudonyms of the same format.

E-mail addresses, phone numbers, payment cards, IBANs, social security numbers, IPv4 addresses and
dates are found by form and checked (Luhn digit, mod-97 digits, number ranges, calendar). Each value is
encrypted within its own format by a keyed Feistel permutation: a card stays a valid card, a date a
date. Equal values get equal pseudonyms in every document, different values different ones, and
whoever holds the key can undo it.

Defined results: a null text stays null and holds nothing; an empty one stays empty; a value that fails
its check is not personal data and stays; where two kinds overlap the earlier in KINDS wins. Only the
named columns are read, so further columns never clash.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame

from tidewater.llm.rows import map_rows

ROUNDS = 10
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


def keyed_bytes(message: bytes, key: bytes, size: int) -> bytes:
    """As many bytes as asked for that only the key tells from random ones."""
    starts = range(0, size, 64)
    return b"".join(
        hashlib.blake2b(message + (start.to_bytes(8) if start else b""), key=key, digest_size=min(64, size)).digest() for start in starts
    )


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0..size-1: a balanced Feistel network, repeated while it falls outside."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (2 * half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            message = f"{kind}:{size}:{i}:".encode() + right.to_bytes(width)
            mixed = keyed_bytes(message, key, width + 8)
            left, right = right, left ^ (int.from_bytes(mixed) & mask)
        value = left << half | right
        if value < size:
            return value


def alphabet_of(c: str) -> str:
    """The characters that may stand in for c; empty if c stays."""
    return next((a for a in (digits, ascii_lowercase, ascii_uppercase) if c in a), "")


def permuted_characters(text: str, key: bytes, kind: str) -> str:
    """Digits become digits and letters letters of the same case; everything else stays."""
    alphabets = [alphabet_of(c) for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, alphabets):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value = permuted(value, size, key, kind)
    out = list(text)
    for i in reversed(range(len(text))):
        if alphabets[i]:
            value, rest = divmod(value, len(alphabets[i]))
            out[i] = alphabets[i][rest]
    return "".join(out)


def refilled(form: str, characters: str) -> str:
    """The letters and digits of `form` replaced in order, its separators kept."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in form)


def plain(value: str) -> str:
    return "".join(c for c in value if c.isalnum())


def luhn_sum(number: str) -> int:
    back = [int(c) for c in reversed(number)]
    return sum(back[::2]) + sum(sum(divmod(2 * d, 10)) for d in back[1::2])


def new_card(value: str, key: bytes) -> str | None:
    number = plain(value)
    if luhn_sum(number) % 10 or len(set(number)) == 1:
        return None
    payload = permuted_characters(number[:-1], key, "card")
    return refilled(value, payload + str(-luhn_sum(payload + "0") % 10))


def iban_rest(country: str, check: str, account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account + country + check)) % 97


def new_iban(value: str, key: bytes) -> str | None:
    code = plain(value)
    if iban_rest(code[:2], code[2:4], code[4:]) != 1:
        return None
    account = permuted_characters(code[4:], key, "iban" + code[:2])
    return refilled(value, f"{code[:2]}{98 - iban_rest(code[:2], '00', account):02}{account}")


def new_email(value: str, key: bytes) -> str:
    """One address has one pseudonym, whatever its case, which stays as it was letter by letter."""
    name, dot, top = value.rpartition(".")
    new = permuted_characters(name.lower(), key, "email")
    return "".join(n.upper() if old in ascii_uppercase else n for n, old in zip(new, name)) + dot + top


def new_phone(value: str, key: bytes) -> str:
    country = re.match(r"\+[0-9]{1,3}(?=[ .(-])|\+", value)[0]
    return country + permuted_characters(value[len(country) :], key, "phone" + country)


def new_local_phone(value: str, key: bytes) -> str | None:
    """Nine to eleven digits; a leading zero stays, and no other number gets one."""
    if not 9 <= len(plain(value)) <= 11:
        return None
    zero = re.match(r"\(?0|", value)[0]
    new = value
    while True:
        new = zero + permuted_characters(new[len(zero) :], key, "local" + zero)
        if KINDS["local_phone"][0].fullmatch(new) and (zero or plain(new)[0] != "0"):
            return new


def new_ssn(value: str, key: bytes) -> str | None:
    """Area 001 to 899 without 666, group 01 to 99, serial 0001 to 9999."""
    area, group, serial = map(int, value.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    number, serial = divmod(permuted(number, 898 * 99 * 9999, key, "ssn"), 9999)
    area, group = divmod(number, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def new_address(value: str, key: bytes) -> str | None:
    parts = value.split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts):
        return None
    number = permuted(int.from_bytes(bytes(map(int, parts))), 2**32, key, "ip")
    return ".".join(map(str, number.to_bytes(4)))


def new_date(value: str, key: bytes) -> str | None:
    """Year-month-day, or day and month before the year, between 1900 and 2099.

    The month is read first only where the day cannot be, and the new date is again one of these.
    """
    mark = "-" if "-" in value else "/" if "/" in value else "."
    month_first = value[4] != mark and int(value[3:5]) > 12
    form = ("%Y-%m-%d" if value[4] == mark else "%m-%d-%Y" if month_first else "%d-%m-%Y").replace("-", mark)
    try:
        day = dt.datetime.strptime(value, form).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    while True:
        day = FIRST_DAY + permuted(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
        date = dt.date.fromordinal(day)
        if not month_first or date.day > 12:
            return date.strftime(form)


#: How each kind looks, and what replaces a value (None: the value fails its check). Every pattern
#: begins with a plain character class, on which the search can skip ahead; what may not stand before
#: the value is checked after its first character.
KINDS: dict[str, tuple[re.Pattern, Callable[[str, bytes], str | None]]] = {
    "email": (
        re.compile(
            r"[A-Za-z0-9._%+-](?<![A-Za-z0-9._%+-]{2})[A-Za-z0-9._%+-]*"
            r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
        ),
        new_email,
    ),
    "iban": (
        re.compile(
            r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
        ),
        new_iban,
    ),
    "phone": (
        re.compile(
            r"\+(?<![0-9+]{2})[0-9](?:(?:[ .-]?\(|\)[ .-]?|[ .-])?[0-9]){6,14}(?![0-9])"
        ),
        new_phone,
    ),
    "card": (
        re.compile(
            r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
            r"|[0-9]{3}([ -])[0-9]{6}\2[0-9]{5})(?![0-9])"
        ),
        new_card,
    ),
    "ssn": (re.compile(r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])"), new_ssn),
    "ip": (
        re.compile(r"[0-9](?<![0-9.][0-9])[0-9]{0,2}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"),
        new_address,
    ),
    "date": (
        re.compile(
            r"[0-9](?<![0-9./-][0-9])(?:[0-9]{3}([-/.])[0-9]{2}\1[0-9]{2}|[0-9]([-/.])[0-9]{2}\2[0-9]{4})"
            r"(?![0-9]|[./-][0-9])"
        ),
        new_date,
    ),
    # (743) 555-3824, 743-555-3824, 1-743-555-3824, 06 12 34 56 78, (020) 7946 0958
    "local_phone": (
        re.compile(
            r"[0-9(](?<![A-Za-z0-9+][0-9(])(?<![0-9][.-][0-9])(?:"
            r"(?<=\()[0-9]{3}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
            r"|(?<=[1-9])[0-9]{2}([ .-])[0-9]{3}\1[0-9]{4}"
            r"|(?<=1)([ .-])[0-9]{3}\2[0-9]{3}\2[0-9]{4}"
            r"|(?:(?<=0)|(?<=\()0)[1-9][0-9]{0,3}(?:\) ?[0-9]{2,8}|([ .-])[0-9]{2,8})(?:[ .-][0-9]{2,4}){0,3}"
            r")(?![0-9]|[.-][0-9])"
        ),
        new_local_phone,
    ),
}
#: A character without which a kind cannot occur.
SIGNS = {"email": "@", "phone": "+"}


def pseudonymised(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with every value replaced, and the kinds replaced in text order."""
    found: list[tuple[int, int, str, str]] = []
    for kind, (pattern, renew) in KINDS.items():
        if SIGNS.get(kind, "") not in text:
            continue
        taken = found.copy()
        for m in pattern.finditer(text):
            if any(m.start() < b and a < m.end() for a, b, _, _ in taken):
                continue
            if (new := renew(m[0], key)) is not None:
                found.append((m.start(), m.end(), new, kind))
    parts, at = [], 0
    for a, b, new, _ in sorted(found):
        parts += text[at:a], new
        at = b
    return "".join(parts) + text[at:], [kind for *_, kind in sorted(found)]


def describe(key: bytes, row: dict) -> dict:
    if row["text"] is None:
        return {"doc_id": row["doc_id"], "text": None, "n_values": 0, "kinds": []}
    text, kinds = pseudonymised(row["text"], key)
    return {"doc_id": row["doc_id"], "text": text, "n_values": len(kinds), "kinds": kinds}


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """One row per document: its text with pseudonyms, how many there are, and of which kinds."""
    schema = "doc_id bigint, text string, n_values bigint, kinds array<string>"
    return map_rows(documents.select("doc_id", "text"), partial(describe, key), schema)
