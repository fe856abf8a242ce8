"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass the checks of their kind are replaced by others of
the same kind and format: a card number by one with a valid check digit, a
date by a date.  The replacement is a keyed permutation (a Feistel network
over the values of the format), so it cannot be undone without the key, equal
values get equal pseudonyms in all documents, and different ones stay apart.

E-mail addresses and secrets are treated in the same way, letter by letter and
digit by digit.  Everything else, such as numbers that fail their check, stays
as it is.  One pass over whole texts; nothing is shuffled.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from carrierlake.llm.batches import once_per_worker

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # dates up to the end of 2099

# What to look for; the names are the kinds that are reported.
_KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"""(?<=["'=: ])(?<![\w-])(?=[A-Za-z]*\d)[0-9A-Za-z_-]{20,}(?![\w-])""",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "day": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d/-]|\.\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])",
    "card": r"(?<!\d)(?<!\D-)\d(?:[ -]?\d){12,18}(?!\d|-\D)",
}
PATTERN = re.compile("|".join(f"(?P<{kind}>{form})" for kind, form in _KINDS.items()))
_FORMS = {kind: re.compile(form) for kind, form in _KINDS.items()}
# A card number among other numbers: an issuer's first digits, and no short groups but a last one of three.
_CARD_AMONG_NUMBERS = re.compile(r"(?:[3-6]\d|2[2-7])\d{2,}(?:[ -]\d{4,})*(?:[ -]\d{3})?")
_FIRST_GROUP = re.compile(r"\w+|\W")
_SECRET_NAME = re.compile(r"(?:token|key|secret|password|passwd|pwd)\W{1,5}$", re.IGNORECASE)


class Pseudonyms:
    """Keyed permutations of the values of a format."""

    def __init__(self, key: bytes):
        self.key = blake2b(key, digest_size=32).digest()
        self.permute = lru_cache(maxsize=100_000)(self._permute)

    def _permute(self, value: int, size: int, kind: str) -> int:
        """Another number below ``size``: Feistel rounds, repeated while the result is too large."""
        half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in range(ROUNDS):
                told = f"{kind}:{size}:{turn}:{right}".encode()
                mixed = int.from_bytes(blake2b(told, key=self.key, digest_size=16).digest()) & mask
                left, right = right, left ^ mixed
            value = left << half | right
            if value < size:
                return value

    def letters(self, text: str, kind: str) -> str:
        """Permute a text among those with letters and digits in the same places; case and signs stay."""
        is_hex = re.fullmatch(r"[0-9a-fA-F]+", text) is not None
        hexadecimal, alphabet, digits = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz", "0123456789"
        low = text.lower()
        bases = [hexadecimal if is_hex else digits if c in digits else alphabet if c in alphabet else "" for c in low]
        value, size = 0, 1
        for c, base in zip(low, bases):
            if base:
                value, size = value * len(base) + base.index(c), size * len(base)
        value = self.permute(value, size, kind) if size > 1 else value
        out = []
        for c, base in zip(reversed(text), reversed(bases)):
            if base:
                value, at = divmod(value, len(base))
                out.append(base[at].upper() if c.isupper() else base[at])
            else:
                out.append(c)
        return "".join(reversed(out)).upper() if text.isupper() else "".join(reversed(out))

    def digits(self, text: str, kind: str, check: Callable[[str], str] | None = None) -> str:
        """Permute the digits of a number; with ``check``, its last digit is worked out anew."""
        old = re.sub(r"\D", "", text)
        body = old[:-1] if check else old
        new = str(self.permute(int(body), 10 ** len(body), kind)).zfill(len(body))
        fresh = iter(new + check(new) if check else new)
        return re.sub(r"\d", lambda _: next(fresh), text)


def luhn_digit(body: str) -> str:
    """The check digit that completes a card number."""
    doubled = [int(c) * (2 if i % 2 == 0 else 1) for i, c in enumerate(reversed(body))]
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def iban_rest(text: str) -> int:
    """Remainder of an account number by 97; 1 if its check digits are right."""
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97


def _day(text: str) -> tuple[date, str] | None:
    for form in ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y"):
        numbers = re.findall(r"\d+", text)
        order = [x for x in re.findall(r"%(\w)", form)]
        if len(re.sub(r"%\w", "", form)) == 2 and re.sub(r"\d", "", text) == re.sub(r"%\w", "", form) and (
                len(numbers[0]) == 4) == (order[0] == "Y"):
            part = dict(zip(order, map(int, numbers)))
            try:
                return date(part["Y"], part["m"], part["d"]), form
            except ValueError:
                continue
    return None


def replace_value(kind: str, text: str, before: str, names: Pseudonyms) -> str | None:
    """The pseudonym of a found value, or None if it fails the check of its kind."""
    if kind == "email":
        local, _, domain = text.partition("@")
        return f"{names.letters(local, kind)}@{domain}"
    if kind == "secret":
        return names.letters(text, kind) if _SECRET_NAME.search(before) else None
    if kind == "address":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        new = names.permute(int.from_bytes(bytes(parts)), 1 << 32, kind)
        return ".".join(map(str, new.to_bytes(4)))
    if kind == "day":
        found = _day(text)
        number = (found[0] - FIRST_DAY).days if found else -1
        if not 0 <= number < DAYS:
            return None
        return (FIRST_DAY + timedelta(names.permute(number, DAYS, kind))).strftime(found[1])
    if kind == "iban":
        if iban_rest(text) != 1:
            return None
        body = names.letters(text[4:], kind)
        return f"{text[:2]}{98 - iban_rest(f'{text[:2]}00{body}'):02d}{body}"
    if kind == "card":
        number = re.sub(r"\D", "", text)
        return names.digits(text, kind, luhn_digit) if luhn_digit(number[:-1]) == number[-1] else None
    if kind == "phone":
        head = re.match(r"\+\d{1,3}[ .-]?", text)
        start = head.end() if head else 0
        return text[:start] + names.digits(text[start:], kind)
    return None if text[:3] in ("000", "666") else names.digits(text, kind)


def _readings(text: str, start: int, first_kind: str) -> Iterator[tuple[str, str]]:
    """Kinds and values that may begin at ``start``.

    Account and card numbers can run into a word or number behind them, so
    after the longest value come the shorter ones that end at a separator.
    """
    order = list(_KINDS)
    for kind in order[order.index(first_kind):]:
        stop = len(text)
        while match := _FORMS[kind].match(text, start, stop):
            among = stop < len(text) or re.search(r"\d[ -]$", text[max(0, start - 2):start])
            if kind != "card" or not among or _CARD_AMONG_NUMBERS.fullmatch(match[0]):
                yield kind, match[0]
            stop = start + max(match[0].rfind(" "), match[0].rfind("-"))
            if kind not in ("iban", "card") or stop < start:
                break


def pseudonymise_text(text: str, names: Pseudonyms) -> tuple[str, list[str]]:
    """The text with its personal data replaced, and the kinds that were found, in order."""
    kinds: list[str] = []
    parts: list[str] = []
    done = at = 0
    while match := PATTERN.search(text, at):
        start = match.start()
        before = text[max(0, start - 24):start]
        for kind, value in _readings(text, start, match.lastgroup):
            if (new := replace_value(kind, value, before, names)) is not None:
                kinds.append(kind)
                parts += text[done:start], new
                done = at = start + len(value)
                break
        else:
            # Nothing begins here, but something may within what was matched.
            at = _FIRST_GROUP.match(text, start).end()
    return "".join([*parts, text[done:]]), kinds


_MAY_MATCH = re.compile(r"[0-9@]")


def pseudonymise(text: Column, key: bytes) -> Column:
    """``struct<text string, kinds array<string>>`` for every text; a null text stays null without kinds."""
    worker_key = uuid.uuid4().hex

    @F.pandas_udf("text string, kinds array<string>")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = once_per_worker(worker_key, lambda: Pseudonyms(key))
        for texts in batches:
            done = [pseudonymise_text(t, names) if t and _MAY_MATCH.search(t) else (t, []) for t in texts]
            yield pd.DataFrame(done, columns=["text", "kinds"])

    return replace(text)
