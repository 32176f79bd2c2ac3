"""Personal data in texts: patterns propose spans, checksums confirm them, and
words nearby raise or lower the score of what has no checksum.

E-mail and IP addresses, payment cards (Luhn) and international phone numbers
are certain enough by their form. Bank account numbers (IBAN, mod 97), national
insurance style numbers, local phone numbers and secrets are added when their score,
adjusted by context, reaches ``LEAST_SCORE``.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riverbank.llm.frames import map_texts, replace_text

KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")
LEAST_SCORE = 0.6
CONTEXT_CHARS = 40

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,4}\)|0[0-9]{1,4})[\x20/-]?[0-9]{2,4}(?:[\x20-][0-9]{2,4}){1,3}(?![0-9.-])")
_SECRET = re.compile(r"(?<![A-Za-z0-9_])[A-Za-z0-9_-]{16,}(?![A-Za-z0-9_-])")
_CANDIDATE = r"[0-9@]"

# Words that make a reading of the span next to them likelier.
CONTEXT = {
    "iban": ("iban", "account", "konto", "compte", "cuenta", "bank"),
    "national_id": ("ssn", "social security", "insurance", "tax id"),
    "phone": ("phone", "tel", "mobile", "call", "fax", "telefon"),
    "secret": ("password", "token", "secret", "api_key", "apikey", "api key", "passwd"),
}
# Words that speak for an ordinary number.
OTHERWISE = ("order", "invoice", "isbn", "version", "serial", "part no")


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """The check digits of an international bank account number."""
    plain = account.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> list[tuple[int, int, str]]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            found.append((start, done, "email"))
        at = text.find("@", max(at + 1, done))
    return found


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def certain_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what is personal data by its form alone, in order."""
    found = _emails(text)
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    found += [(*m.span(), "card") for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _score(text: str, start: int, end: int, kind: str, base: float) -> float:
    before = text[max(0, start - CONTEXT_CHARS):start].lower()
    near = before + " " + text[end:end + CONTEXT_CHARS].lower()
    if any(w in (before if kind == "secret" else near) for w in CONTEXT[kind]):
        base += 0.4
    return base - 0.3 * any(w in before for w in OTHERWISE)


class Gaps:
    """What lies between spans, which may overlap one another, and between those taken since."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def take(self, start: int, end: int) -> bool:
        """Whether nothing taken overlaps this span; if so, it is taken now."""
        at = bisect_right(self.ends, start)
        if at < len(self.starts) and self.starts[at] < end:
            return False
        self.starts.insert(at, start)
        self.ends.insert(at, end)
        return True


def personal_spans(text: str) -> list[tuple[int, int, str]]:
    """The certain spans and those whose score, with context, is high enough.
    An added span never overlaps another one."""
    found = certain_spans(text)
    taken = [(a, b) for a, b, _ in found]
    added = []
    proposals: tuple[tuple[re.Pattern, str, float, Callable[[str], bool]], ...] = (
        (_IBAN, "iban", 0.7, mod97), (_NATIONAL_ID, "national_id", 0.3, lambda s: s[:3] not in ("000", "666") and s[0] != "9"),
        (_LOCAL_PHONE, "phone", 0.3, lambda s: 7 <= len(_digits(s)) <= 15),
        (_SECRET, "secret", 0.3, lambda s: any(c.isdigit() for c in s) and any(c.isalpha() for c in s)))
    for pattern, kind, base, valid in proposals:
        for m in pattern.finditer(text):
            start, end = m.span()
            if valid(m[0]) and _score(text, start, end, kind, base) >= LEAST_SCORE:
                added.append((start, end, kind))
    free = Gaps(taken)
    found += [span for span in added if free.take(*span[:2])]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _span_columns(texts: pa.Array) -> list[pa.Array]:
    worth = pc.fill_null(pc.match_substring_regex(texts, _CANDIDATE), False).to_pylist()
    empty = (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    rows = []
    for i, any_found in enumerate(worth):
        if not any_found:
            rows.append(empty)
            continue
        text = texts[i].as_py()
        certain = certain_spans(text)
        kinds = [k for _, _, k in certain]
        rows.append((*[kinds.count(k) for k in KINDS[:4]], hashlib.sha256(_joined(certain).encode()).hexdigest(), _joined(personal_spans(text))))
    return [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 4, pa.string(), pa.string()])]


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus the counts ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone`` of certain spans, ``base_sha256`` of their list, and ``spans``, all spans as
    ``kind:start:end`` in code points, comma-joined. Null and empty texts hold none."""
    return map_texts(docs, text_col, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", _span_columns)


def mask(text: str) -> str:
    """The text with each span replaced by its kind in angle brackets."""
    out, done = [], 0
    for start, end, kind in personal_spans(text):
        if end > done:
            out += [text[done:start], f"<{kind}>"] if start >= done else []
            done = end
    return "".join(out) + text[done:]


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every personal span of its text replaced. No row goes; null stays null."""
    def change(texts: pa.Array) -> pa.Array:
        worth = pc.fill_null(pc.match_substring_regex(texts, _CANDIDATE), False).to_numpy(zero_copy_only=False)
        if not worth.any():
            return texts
        changed = pa.array([mask(t) for t in texts.filter(pa.array(worth)).to_pylist()], texts.type)
        return pc.replace_with_mask(texts, pa.array(worth), changed)

    return replace_text(docs, text_col, change)


def personal_data_in_documents(spark, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
