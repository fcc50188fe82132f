"""Personal data in texts, also where it is disguised, at its place in the original text.

Plain emails, IP addresses, card and phone numbers are found as they stand.
Then transducers rewrite disguises: look-alike characters, digits spelled as
words, "at" and "dot" for signs. Each keeps, for every character it writes,
the span of source characters that it stands for. What is found in the
rewritten text is mapped back over these spans and added, unless a plain find
already holds it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
FOUR_NUMBERS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, and signs like @ and the full stop.
LOOK_ALIKES = dict(zip("асеорхуіјѕԁһАВСЕНІЈКМОРЅТХУ" "οανιΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "﹫。․", "aceopxyijsdhABCEHIJKMOPSTXY" "oaviABEZHIKMNOPTYX" "@.."))
FULL_WIDTH = {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
LATIN = str.maketrans(LOOK_ALIKES | FULL_WIDTH)
ANY_LOOK_ALIKE = re.compile("[" + "".join(LOOK_ALIKES) + "！-～]")

# Digits as words in English, German, French and Spanish.
DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
DOT_WORD = r"(?:dot|punkt|point|punto)"
DIGIT_WORD = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
DIGITS = rf"(?:{DIGIT_WORD}|[0-9]++)\b"
SPELLED_NUMBER = re.compile(rf"(?i)(?:\bplus[ -]+|\+)?\b{DIGITS}(?:(?:[ ()-]++|\.)(?:{DOT_WORD}[ -]+)?{DIGITS})+")
NUMBER_PART = re.compile(r"[^\W_]+|[\W_]+")
BRACKETED = re.compile(rf"(?i)[ ]?[\[({{<][ ]?(?:(at|@)|{DOT_WORD}|\.)[ ]?[\])}}>][ ]?")
DOT = rf"(?:\.| {DOT_WORD} )"
TOP_DOMAIN = "(?:com|org|net|edu|gov|info|io|eu|de|fr|uk|ch)"  # after a spoken dot, which may be an ordinary word
ADDRESS_END = re.compile(rf"(?i)(?<=[a-z0-9_%+-])( ?@ ?| at )[a-z0-9-]+(?:{DOT}[a-z0-9-]+)*(?:\.[a-z][a-z0-9-]+| {DOT_WORD} {TOP_DOMAIN})(?![a-z0-9-])")
MAIL_BEFORE_AT = re.compile(r"(?i)\b(?:e-?mails?|mails?|courriel|correo)\b[^\n]*[^a-z0-9._%+-](?!(?:us|me|him|her|them|you) )[a-z0-9._%+-]+ $")
MAIL_REACH = 60
SPOKEN_BEFORE_AT = re.compile(rf"(?i)(?<=[a-z0-9_%+-])(?: {DOT_WORD} [a-z0-9._%+-]+)+$")
SPOKEN_DOT = re.compile(rf"(?i) {DOT_WORD} ")
LONGEST_LOCAL_PART = 400  # 64 characters, every other one a dot that is spelled out


def _emails(text: str) -> Iterator[tuple[int, int]]:
    floor = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            floor = domain.end()
            yield start, floor
        at = text.find("@", max(at + 1, floor))


def _is_card(digits: str) -> bool:
    """16 to 19 digits that pass the Luhn check."""
    if not 16 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_plain(text: str) -> list[Span]:
    """Spans (kind, start, end) by kind as in ``KINDS``, then start; leftmost and not overlapping within a kind."""
    found = [("email", *span) for span in _emails(text)]
    for m in FOUR_NUMBERS.finditer(text):
        if all(len(n.lstrip("0")) < 4 and int(n.lstrip("0") or 0) <= 255 for n in m.group().split(".")):
            found.append(("ip", *m.span()))
    found += [("card", *m.span()) for m in CARD.finditer(text) if _is_card(_digits(m.group()))]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return found


class Rewritten:
    """A text in which spans were replaced; knows the source span of each of its characters."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Put each new text in place of its span; all of it stands for the whole span."""
        text, starts, ends, at = [], [], [], 0
        for start, end, new in [*edits, (len(self.text), len(self.text), "")]:
            text += self.text[at:start], new
            starts += self.starts[at:start]
            ends += self.ends[at:start]
            if new:
                starts += [self.starts[start]] * len(new)
                ends += [self.ends[end - 1]] * len(new)
            at = end
        self.text, self.starts, self.ends = "".join(text), starts, ends


def _number_edits(m: re.Match) -> Iterator[tuple[int, int, str]]:
    """Spelled digits of a number as digits, without the spaces between; those beside plain digits keep one space.

    A lone digit word at the end of plain digits is taken for a word of the sentence.
    """
    parts = [(m.start() + p.start(), m.start() + p.end(), p.group().lower()) for p in NUMBER_PART.finditer(m.group())]
    spelled = [word in DIGIT_WORDS for _, _, word in parts]
    plain = ["0" <= word[0] <= "9" for _, _, word in parts]
    n_digits = sum(spelled) + sum(len(word) for (_, _, word), p in zip(parts, plain) if p)
    if n_digits < 4 or not any(spelled) or (sum(spelled) == 1 and (spelled[-1] or spelled[0])):
        return
    for k, (start, end, word) in enumerate(parts):
        if spelled[k]:
            yield start, end, DIGIT_WORDS[word]
        elif word[0].isalpha():
            yield start, end, "+" if word == "plus" else "."
        elif 0 < k and not word.strip(" -") and not (plain[k - 1] and plain[k + 1]):
            beside_plain = (plain[k - 1] and spelled[k + 1]) or (spelled[k - 1] and plain[k + 1])
            yield start, end, " " if beside_plain else ""


def _address_edits(text: str) -> Iterator[tuple[int, int, str]]:
    """Each sign of an address that is spelled out or set apart, on both sides of the "at".

    A plain "at" is an ordinary word, as in "visit us at example.com". It is
    taken for the sign only between spoken dots or if mail is mentioned shortly before.
    """
    floor = 0
    for m in ADDRESS_END.finditer(text):
        before = SPOKEN_BEFORE_AT.search(text, max(floor, m.start() - LONGEST_LOCAL_PART), m.start())
        if m[1] == " at " and not (before and SPOKEN_DOT.search(text, m.end(1), m.end())) and not MAIL_BEFORE_AT.search(text, max(0, m.start() - MAIL_REACH), m.start() + 1):
            continue
        if before:
            yield from ((*dot.span(), ".") for dot in SPOKEN_DOT.finditer(text, *before.span()))
        if m[1] != "@":
            yield *m.span(1), "@"
        yield from ((*dot.span(), ".") for dot in SPOKEN_DOT.finditer(text, m.end(1), m.end()))
        floor = m.end()


def rewrite(text: str) -> Rewritten | None:
    """The text without disguises, or None if it has none."""
    plain = text.translate(LATIN) if not text.isascii() and ANY_LOOK_ALIKE.search(text) else text
    out = Rewritten(plain)
    if edits := [e for m in SPELLED_NUMBER.finditer(out.text) for e in _number_edits(m)]:
        out.replace(edits)
    if edits := [(*m.span(), "@" if m[1] else ".") for m in BRACKETED.finditer(out.text)]:
        out.replace(edits)
    if edits := list(_address_edits(out.text)):
        out.replace(edits)
    return out if plain != text or not isinstance(out.starts, range) else None


def find_all(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans with the disguised ones, both by kind and start."""
    plain = find_plain(text)
    out = rewrite(text)
    if out is None:
        return plain, plain
    hidden = {(kind, out.starts[start], out.ends[end - 1]) for kind, start, end in find_plain(out.text)}
    added = [h for h in hidden if not any(start <= h[1] and h[2] <= end for _, start, end in plain)]
    return plain, sorted({*plain, *added}, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def mask(text: str | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text:
        return text
    out, at = [], 0
    for kind, start, end in sorted(find_all(text)[1], key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += text[at:start], f"<{kind.upper()}>"
        at = max(at, end)
    return "".join((*out, text[at:]))


def mask_personal_data(docs: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """``docs`` with personal data in ``text`` masked and the column ``length``, if there is one, set to the new length.

    Null and empty texts, and those without personal data, stay as they are.
    """
    masked = docs.withColumn(text, F.udf(mask, "string", useArrow=True)(docs[text]))
    return masked.withColumn(length, F.length(text).cast(docs.schema[length].dataType)) if length in docs.columns else masked


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of plain finds by kind, the SHA-256 of their list and the list of all spans; null counts as empty."""

    @F.udf("n_email long, n_ip long, n_card long, n_phone long, plain string, spans string", useArrow=True)
    def find(value):
        plain, every = find_all(value or "")
        return (*(sum(s[0] == kind for s in plain) for kind in KINDS), listed(plain), listed(every))

    found = docs.withColumn("__found", find(docs[text]))
    columns = {c: F.col(f"__found.{c}") for c in ("n_email", "n_ip", "n_card", "n_phone", "spans")}
    return found.withColumns(columns | {"base_sha256": F.sha2("__found.plain", 256)}).drop("__found")
