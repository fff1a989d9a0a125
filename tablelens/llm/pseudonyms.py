"""Personal numbers, addresses and dates replaced by keyed pseudonyms of the same format.

Every value is read as an integer in the range that its format allows, and a
Feistel network keyed with a secret permutes that range. Equal values get equal
pseudonyms in all documents, different values different ones, and the holder of
the key can invert them.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Letters of an e-mail name that are permuted together; their range has to fit into two digests of 256 bits.
NAME_PIECE = 100
#: Dates from the first to the last day, both included, are permuted among themselves.
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1), datetime.date(2099, 12, 31)


def permuted(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """The image of ``value`` under a keyed permutation of range(size), or with ``back`` its origin."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8

    def mangled(i: int, x: int) -> int:
        digest = hashlib.blake2b(x.to_bytes(width, "big"), digest_size=32, key=key, salt=i.to_bytes(2, "big"), person=f"{kind}{size % 9973}".encode()[:16])
        return int.from_bytes(digest.digest(), "big") & mask

    while True:  # values outside the range go on until they are back in it
        left, right = value >> half, value & mask
        if back:
            for i in reversed(range(ROUNDS)):
                left, right = right ^ mangled(i, left), left
        else:
            for i in range(ROUNDS):
                left, right = right, left ^ mangled(i, right)
        value = left << half | right
        if value < size:
            return value


def check_digit(payload: str) -> str:
    """The digit that makes ``payload`` pass the Luhn test."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def _digits(text: str, key: bytes, kind: str, back: bool) -> str:
    """``text`` with its digits permuted together; other characters stay."""
    digits = re.sub(r"\D", "", text)
    new = iter(f"{permuted(int(digits), 10 ** len(digits), key, kind + str(len(digits)), back):0{len(digits)}d}")
    return re.sub(r"\d", lambda _: next(new), text)


def _number(m: re.Match, key: bytes, back: bool) -> str | None:
    """A card number stays one that passes the Luhn test; an account number stays one that doesn't."""
    digits = re.sub(r"\D", "", m[0])
    offset = (int(digits[-1]) - int(check_digit(digits[:-1]))) % 10
    payload = f"{permuted(int(digits[:-1]), 10 ** (len(digits) - 1), key, f'number{len(digits)}', back):0{len(digits) - 1}d}"
    new = iter(payload + str((int(check_digit(payload)) + offset) % 10))
    return re.sub(r"\d", lambda _: next(new), m[0])


def _phone(m: re.Match, key: bytes, back: bool) -> str | None:
    return m[1] + _digits(m[2], key, "phone", back)


def _email(m: re.Match, key: bytes, back: bool) -> str | None:
    """Letters of the local part stay letters, digits stay digits; the domain stays.

    Longer names are permuted in pieces, each under a key that depends on the pseudonym before it.
    """
    out = ""
    for at in range(0, len(m[1]), NAME_PIECE):
        piece = m[1][at : at + NAME_PIECE]
        before = (m[1] if back else out)[max(0, at - NAME_PIECE) : at]
        out += _name_piece(piece, hashlib.blake2b(before.encode(), digest_size=32, key=key).digest() if at else key, back)
    return out + m[2]


def _name_piece(name: str, key: bytes, back: bool) -> str:
    size, value, places = 1, 0, []
    for c in name:
        radix, base = (10, "0") if c.isdigit() else (26, "a" if c.islower() else "A") if c.isalpha() else (1, c)
        value, size = value * radix + ord(c) - ord(base), size * radix
        places.append((radix, base))
    shape = hashlib.sha256(repr(places).encode()).hexdigest()[:8]
    value, out = permuted(value, size, key, f"mail{shape}", back), []
    for radix, base in reversed(places):
        value, rest = divmod(value, radix)
        out.append(chr(ord(base) + rest))
    return "".join(reversed(out))


def _address(m: re.Match, key: bytes, back: bool) -> str | None:
    try:
        return str(ipaddress.IPv4Address(permuted(int(ipaddress.IPv4Address(m[0])), 1 << 32, key, "ipv4", back)))
    except ipaddress.AddressValueError:
        return None


def _address6(m: re.Match, key: bytes, back: bool) -> str | None:
    try:
        return str(ipaddress.IPv6Address(permuted(int(ipaddress.IPv6Address(m[0])), 1 << 128, key, "ipv6", back)))
    except ipaddress.AddressValueError:
        return None


def _date(m: re.Match, key: bytes, back: bool) -> str | None:
    """Day before month, or month before day where only that is a date; the pseudonym can be read in the same way only."""
    year, month, day = (m["y"], m["m"], m["d"]) if m["y"] else (m["y2"], m["m2"], m["d2"])
    month_first = m["s"] == "/" and int(month) > 12
    if month_first:
        month, day = day, month
    try:
        new = datetime.date(int(year), int(month), int(day))
    except ValueError:
        return None
    if not FIRST_DAY <= new <= LAST_DAY:
        return None
    while True:
        days = permuted((new - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key, "date", back)
        new = FIRST_DAY + datetime.timedelta(days)
        if new.day > 12 or not month_first:
            break
    if m["y"]:
        return f"{new.year:04d}-{new.month:02d}-{new.day:02d}"
    first, second = (new.month, new.day) if month_first else (new.day, new.month)
    return f"{first:02d}{m['s']}{second:02d}{m['s']}{new.year:04d}"


def _local_phone(m: re.Match, key: bytes, back: bool) -> str | None:
    """The same digits as after a country code, so that a number stays linked with its international form."""
    return _digits(m[0], key, "phone", back)


def _social_security(m: re.Match, key: bytes, back: bool) -> str | None:
    def issued(digits: str) -> bool:
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"

    digits = m[0].replace("-", "")
    if not issued(digits):
        return None
    while True:
        digits = f"{permuted(int(digits), 10**9, key, 'social', back):09d}"
        if issued(digits):
            return f"{digits[:3]}-{digits[3:5]}-{digits[5:]}"


def _iban(m: re.Match, key: bytes, back: bool) -> str | None:
    """Country, spaces and the places of letters and digits stay; the new check digits are right."""
    def checked(country: str, account: str) -> str:
        return f"{98 - int(''.join(str(int(c, 36)) for c in f'{account}{country}00')) % 97:02d}"

    plain = m[0].replace(" ", "")
    country, account = plain[:2], plain[4:]
    if plain[2:4] != checked(country, account):
        return None
    account = _name_piece(account, key, back)
    new = iter(country + checked(country, account) + account)
    return re.sub("[^ ]", lambda _: next(new), m[0])


#: Country codes by how many digits always follow them.
COUNTRIES = {10: "1|7|30|44|90|91", 9: "27|31|33|34|41|48|61|351|380|420|421", 8: "45|47|65|852"}
#: Elsewhere numbers vary in length; they end with a group of four digits, or with the group after a shorter one.
OTHER_PHONE = r"(?<![\w+])(\+\d{1,3}[ -]?)(\(?\d{2,4}\)?[ -]?\d{3,4}[ -]?(?:\d{2,3}[ -]?\d{2,4}|\d{2,4}))(?!\d)"

#: Country codes of bank accounts (IBAN) by their length.
IBANS = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK", 21: "CH|HR|LI|LV", 22: "BG|BH|DE|GB|GE|IE|ME|RS",
    23: "AE|GI|IL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN", 25: "PT", 26: "IS|TR", 27: "FR|GR|IT|MC|SM", 28: "AL|AZ|CY|DO|GT|HU|LB|PL", 31: "MT",
}
IBAN = "|".join(rf"(?:{codes})\d\d(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n, codes in IBANS.items())

#: Formats in the order in which they are sought, each in the text between the values found before.
FORMATS: list[tuple[str, re.Pattern, Callable[[re.Match, bytes, bool], str | None]]] = [
    ("email", re.compile(r"(?<![A-Za-z0-9._%+-])([A-Za-z0-9][A-Za-z0-9._%+-]*)(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"), _email),
    ("iban", re.compile(rf"\b(?=[A-Z][A-Z]\d\d)(?:{IBAN})\b", re.A), _iban),
    ("date", re.compile(r"(?<![\d./-])(?:(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)|(?P<d2>\d\d)(?P<s>[./])(?P<m2>\d\d)(?P=s)(?P<y2>\d{4}))(?![\d/-]|\.\d)", re.A), _date),
    ("ipv4", re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)", re.A), _address),
    ("ipv6", re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{0,4}(?![\w:]|\.\d)", re.A), _address6),
    *(("phone", re.compile(rf"(?<![\w+])(\+(?:{codes})[ -]?)((?:\(?\d\)?[ -]?){{{n - 1}}}\d)(?!\d)", re.A), _phone) for n, codes in COUNTRIES.items()),
    ("phone", re.compile(OTHER_PHONE, re.A), _phone),
    ("phone", re.compile(r"(?<![\w+.-])(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?!\w|-\d)", re.A), _local_phone),
    ("social", re.compile(r"(?<![\w+.-])\d{3}-\d\d-\d{4}(?!\w|-\d)", re.A), _social_security),
    ("number", re.compile(r"(?<![\w.+-])(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{13,19})(?!\w|[.-]\d)", re.A), _number),
]
_DIGIT = re.compile(r"[0-9]")


def pseudonymised(text: str, key: bytes, back: bool = False) -> tuple[str, list[tuple[int, int, str]]]:
    """The text with its personal values replaced, and their (start, end, kind) in the given text.

    ``back`` restores the original from a pseudonymised text.
    """
    found: list[tuple[int, int, str, str]] = []
    numbers = _DIGIT.search(text) is not None
    for kind, pattern, replaced in FORMATS:
        if "@" in text if kind == "email" else numbers:
            bounds = [0, *(x for f in sorted(found) for x in f[:2]), len(text)]
            for first, last in zip(bounds[::2], bounds[1::2], strict=True):
                for m in pattern.finditer(text, first, last):
                    if (new := replaced(m, key, back)) is not None:
                        found.append((*m.span(), kind, new))
    parts, at = [], 0
    for start, end, _, new in sorted(found):
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]]), sorted(f[:3] for f in found)


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` (doc_id, text) with personal values in each whole text replaced under ``key`` (16 to 64 bytes).

    E-mail addresses, valid dates, IP addresses, phone numbers (international,
    or as ``(415) 555-2671`` and ``415-555-2671``), US social security numbers,
    bank accounts (IBAN) and card or account numbers keep their format; cards
    and IBANs keep valid check digits. An IPv6 address is written in its short
    form. Not recognised are other national phone numbers, dates with month
    names or two-digit years, and names and streets. One row for each row of
    ``docs``; a null text stays null, and other columns are ignored.

    Returns doc_id, text, n_values and spans (kind:start:end in the original text).
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, spans = [], [], []
            for value in batch.column("text"):
                text, found = pseudonymised(value.as_py() or "", key)
                texts.append(text if value.is_valid else None)
                counts.append(len(found))
                spans.append(",".join(f"{k}:{a}:{b}" for a, b, k in found))
            columns = [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_values", "spans"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(replace, f"doc_id {kind}, text string, n_values long, spans string")
