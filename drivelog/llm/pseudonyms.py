"""Format-preserving pseudonyms for personal numbers, dates, addresses and credentials.

A value found in a text is checked (Luhn digit, IBAN remainder, real calendar date, octet range)
and then permuted by a keyed Feistel network over exactly the values of its format. The result
looks like, and passes the same check as, the original. Equal values get equal pseudonyms in all
documents, and different values get different ones.

Defined cases: null stays null; values that fail their check are no personal data and stay; a
value that appears again, in upper case or with other separators, keeps its pseudonym. Repeated
rows get equal results, texts may have any length, and an empty table gives no rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Country codes of one and of two digits; all others have three.
SHORT_CODES = frozenset("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())
ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099

EMAIL = re.compile(r"[\w.+-]+@(?:[\w-]+\.)+[A-Za-z]{2,}")
SECRET = re.compile(r"\b(?=[0-9a-fA-F]*[0-9])(?=[0-9a-fA-F]*[a-fA-F])[0-9a-fA-F]{32,}\b")
#: Access keys that start with a fixed sign of what they are.
ACCESS_KEY = re.compile(r"\b(?P<prefix>AKIA|ASIA|gh[pousr]_|xox[abp]-|sk-)(?P<own>(?=[A-Za-z-]*[0-9])[0-9A-Za-z-]{16,})\b")
IPV6 = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{0,4}(?![\w:]|\.\d)")
NUMBER = re.compile(
    r"""(?<![\w.-])(?:
      (?P<iban>[A-Za-z]{2}\d\d(?:[ ]?[0-9A-Za-z]{4}){2,7}(?:[ ]?[0-9A-Za-z]{1,3})?)(?!\w)
    | (?P<phone>(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}|\d{3}(?P<gap>[.-])\d{3}(?P=gap)\d{4})(?!\d)
    | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?![.]?\d)
    | (?P<day>(?P<y>\d{4})(?P<sep1>[/-])(?P<m>\d\d)(?P=sep1)(?P<d>\d\d)|(?P<d2>\d\d)(?P<sep>[./])(?P<m2>\d\d)(?P=sep)(?P<y2>\d{4}))(?!\d)
    | (?P<ssn>\d{3}-\d\d-\d{4})(?![\d-])
    | (?P<card>\d(?:[ -]?\d){12,18})(?!\d)
    )""",
    re.VERBOSE,
)
#: What every match of NUMBER contains: a run of digits and separators, or the start of an IBAN.
LIKELY = re.compile(r"\d(?:[\d ()./-]{5}|(?<=[A-Za-z]{2}\d)\d ?[0-9A-Za-z]{4})")


class Feistel:
    """Keyed permutations of ``range(size)``."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _round(self, kind: str, i: int, x: int) -> int:
        text = f"{kind}/{i}/{x}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=32).digest(), "little")

    def permute(self, value: int, size: int, kind: str) -> int:
        """Values outside the range that the two halves span are walked on until one is inside."""
        left_size = isqrt(size - 1) + 1
        right_size = -(-size // left_size)
        while True:
            left, right = divmod(value, right_size)
            for i in range(0, ROUNDS, 2):
                left = (left + self._round(kind, i, right)) % left_size
                right = (right + self._round(kind, i + 1, left)) % right_size
            value = left * right_size + right
            if value < size:
                return value


def luhn(digits: str) -> int:
    """0 for a number whose last digit is its check digit."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(x - 9 * (x > 9) for x in doubled) + sum(map(int, digits[::-2]))) % 10


def _refill(pattern: str, symbols: str) -> str:
    """``pattern`` with its letters and digits replaced one by one, case kept."""
    new = iter(symbols)
    return "".join((s.upper() if c.isupper() else s) if c.isalnum() and (s := next(new)) else c for c in pattern)


class Pseudonymiser:
    """Replaces the personal values of a text; ``found`` counts them."""

    def __init__(self, key: bytes):
        self.feistel, self.found = Feistel(key), 0

    def digits(self, value: str, kind: str) -> str:
        return str(self.feistel.permute(int(value), 10 ** len(value), f"{kind}{len(value)}")).zfill(len(value))

    def symbols(self, value: str, kind: str, alphabets: Callable[[str], str]) -> str:
        """Permute within the strings that have a symbol of the same alphabet at each place."""
        sets = [alphabets(c) for c in value]
        number = size = 0
        for c, own in zip(value, sets, strict=True):
            number, size = number * len(own) + own.index(c), max(size, 1) * len(own)
        number, out = self.feistel.permute(number, size, f"{kind}{sets}") if size > 1 else number, []
        for own in reversed(sets):
            number, at = divmod(number, len(own))
            out.append(own[at])
        return "".join(reversed(out))

    def email(self, match: re.Match) -> str:
        self.found += 1
        name, _, host = match[0].partition("@")
        letters, numbers = "abcdefghijklmnopqrstuvwxyz", "0123456789"
        own = lambda c: next((a for a in (numbers, letters, ACCENTED) if c in a), c)
        plain = "".join(c.lower() if len(c.lower()) == 1 else c for c in name)
        new = self.symbols(plain, f"email@{host.lower()}", own)
        return "".join(n.upper() if c.isupper() else n for c, n in zip(name, new, strict=True)) + "@" + host

    def secret(self, match: re.Match) -> str:
        self.found += 1
        return _refill(match[0], self.symbols(match[0].lower(), "secret", lambda _: "0123456789abcdef"))

    def number(self, match: re.Match) -> str:
        kind, value = match.lastgroup, match[0]
        kind = next(k for k in ("iban", "phone", "ip", "day", "ssn", "card") if match[k])
        new = getattr(self, kind)(value, match)
        self.found += new is not None
        return value if new is None else new

    def card(self, value: str, _: re.Match) -> str | None:
        digits = re.sub(r"\D", "", value)
        if luhn(digits) or not int(digits):
            return None
        head = self.digits(digits[:-1], "card")
        return _refill(value, head + str(-luhn(head + "0") % 10))

    def phone(self, value: str, _: re.Match) -> str | None:
        digits = re.sub(r"\D", "", value)
        if not 9 <= len(digits) <= 15:
            return None
        head = next((digits[:n] for n in (1, 2) if digits[:n] in SHORT_CODES), digits[:3]) if value[0] == "+" else ""
        return _refill(value, head + self.digits(digits[len(head) :], "phone"))

    def ip(self, value: str, _: re.Match) -> str | None:
        octets = [int(x) for x in value.split(".")]
        if max(octets) > 255:
            return None
        new = self.feistel.permute(int.from_bytes(bytes(octets)), 2**32, "ip")
        return ".".join(map(str, new.to_bytes(4)))

    def ssn(self, value: str, _: re.Match) -> str | None:
        area, group, serial = value.split("-")
        if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
            return None
        size = 899 * 99 * 9999  # areas 001 to 899, of which 666 is not in use
        number = ((int(area) - 1) * 99 + int(group) - 1) * 9999 + int(serial) - 1
        while True:
            number = self.feistel.permute(number, size, "ssn")
            rest, last = divmod(number, 9999)
            first, mid = divmod(rest, 99)
            if first != 665:
                return f"{first + 1:03}-{mid + 1:02}-{last + 1:04}"

    def day(self, value: str, match: re.Match) -> str | None:
        swapped = False
        parts = [int(match[a] or match[b]) for a, b in (("y", "y2"), ("m", "m2"), ("d", "d2"))]
        if match["sep"] == "/" and (parts[1] > 12 or parts[2] <= 12):
            parts[1], parts[2], swapped = parts[2], parts[1], True  # month first
        try:
            number = dt.date(*parts).toordinal() - FIRST_DAY
        except ValueError:
            return None
        if 0 <= number < DAYS:
            new = dt.date.fromordinal(FIRST_DAY + self.feistel.permute(number, DAYS, "day"))
        else:  # other years stay among themselves
            last = dt.date.max.toordinal()
            while 0 <= (number := self.feistel.permute(number + FIRST_DAY - 1, last, "days") + 1 - FIRST_DAY) < DAYS:
                pass
            new = dt.date.fromordinal(number + FIRST_DAY)
        if match["y"]:
            return new.isoformat().replace("-", match["sep1"])
        first, second = (new.month, new.day) if swapped else (new.day, new.month)
        return match["sep"].join((f"{first:02}", f"{second:02}", f"{new.year:04}"))

    def iban(self, value: str, _: re.Match) -> str | None:
        code = re.sub(" ", "", value).upper()
        remainder = lambda x: int("".join(str(int(c, 36)) for c in x[4:] + x[:4])) % 97
        if remainder(code) != 1:
            return None
        own = lambda c: "0123456789" if c.isdigit() else "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        body = self.symbols(code[4:], f"iban{code[:2]}", own)
        return _refill(value, f"{code[:2]}{98 - remainder(f'{code[:2]}00{body}'):02}{body}")

    def access_key(self, match: re.Match) -> str:
        self.found += 1
        sets = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        return match["prefix"] + self.symbols(match["own"], match["prefix"], lambda c: next((a for a in sets if c in a), c))

    def ipv6(self, match: re.Match) -> str:
        try:
            address = int(ipaddress.IPv6Address(match[0]))
        except ValueError:
            return match[0]
        if address < 2**16:  # no host of its own, as the local host
            return match[0]
        self.found += 1
        return str(ipaddress.IPv6Address(self.feistel.permute(address, 2**128, "ipv6")))

    def text(self, text: str) -> str:
        if "@" in text:
            text = EMAIL.sub(self.email, text)
        if LIKELY.search(text):
            text = NUMBER.sub(self.number, text)
        if ":" in text:
            text = IPV6.sub(self.ipv6, text)
        return ACCESS_KEY.sub(self.access_key, SECRET.sub(self.secret, text))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values of ``text`` replaced, and ``n_pseudonyms``, how many there were.

    ``key`` is the secret that fixes the permutation; with the same key, values stay linked
    between runs. A column named ``n_pseudonyms`` is replaced.
    """
    docs = docs.drop("n_pseudonyms")
    names = docs.columns
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = Pseudonymiser(key.encode())
        for batch in batches:
            texts, counts = [], []
            for value in batch["text"]:
                tool.found, text = 0, value.as_py()
                texts.append(text and tool.text(text))
                counts.append(tool.found)
            columns = [*batch.columns, pa.array(counts, pa.int64())]
            columns[at] = pa.array(texts, batch["text"].type)
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_pseudonyms"])

    return docs.mapInArrow(run, docs.withColumn("n_pseudonyms", F.lit(0).cast("long")).schema)
