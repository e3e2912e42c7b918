"""Secret scans: credentials by pattern, and random strings by how badly a tokenizer compresses them.

Three patterns find assigned credentials, access keys and long hexadecimal strings.  Besides, every
long string with letters is encoded with a byte-pair vocabulary: written language and code
names take few tokens, random strings take one for every character or two.  A string with
fewer characters per token than the limit is reported, unless it is a known kind of identifier:
a digest, a UUID, a plain number, a date, an address or a version.  Where readable words raise a string's ratio,
as in a path or behind a name, its parts between separators are judged on their own.

Spans count code points and end exclusively.  A missing or empty text has no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import TOKENIZER_DIR, load_ranks, read_table

KINDS = ["assign", "access", "hex", "random"]
MAX_CHARS_PER_TOKEN = 2.0
MIN_RANDOM_LENGTH = 16
PLACEHOLDER = "<secret>"

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_RANDOM_LENGTH)
PART = re.compile(r"[A-Za-z0-9]+")
UUID = r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
PART_OR_UUID = re.compile(rf"{UUID}(?![A-Za-z0-9])|[A-Za-z0-9]+")
# Identifiers that look random but are no secrets: digests of 128 to 512 bits, UUIDs, numbers and dates.
IDENTIFIER = re.compile(r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}"
                        rf"|[0-9A-Fa-f]{{128}}|{UUID}"
                        r"|[0-9_+/=-]+(?:[TZ][0-9_+/=-]*)*)")
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_SPANS_DDL = "array<struct<kind:string,start:bigint,end:bigint>>"


def load_counter(folder: str):
    """A function that counts the tokens of a short string without spaces."""
    encode = load_ranks(folder).encode_ordinary
    return lambda text: len(encode(text))


def is_random(text: str, count_tokens, limit: float = MAX_CHARS_PER_TOKEN) -> bool:
    """Whether a string without spaces compresses too badly to be a word, name or known identifier."""
    if not re.search("[A-Za-z]", text) or IDENTIFIER.fullmatch(text):
        return False
    return len(text) < limit * count_tokens(text)


def random_spans(text: str, start: int, end: int, count_tokens, limit: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, int]]:
    """The random strings in a run without spaces: the whole run, or else its parts between separators.

    Neighbouring parts that each compress badly count as one string, since keys may hold separators.
    """
    if is_random(text[start:end], count_tokens, limit):
        return [(start, end)]
    found: list[tuple[int, int]] = []
    joined = False
    for part in PART_OR_UUID.finditer(text, start, end):
        a, b = part.span()
        known = b - a >= MIN_RANDOM_LENGTH and IDENTIFIER.fullmatch(part[0])
        if known or b - a >= limit * count_tokens(part[0]):
            joined = False
        elif joined:
            found[-1] = found[-1][0], b
        else:
            found.append((a, b))
            joined = True
    return [(a, b) for a, b in found if b - a >= MIN_RANDOM_LENGTH and is_random(text[a:b], count_tokens, limit)]


def unreported(text: str, start: int, end: int, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What the disjoint spans ``taken`` leave of a run; a part between separators goes only if covered completely."""
    out, at = [], start
    for part in PART.finditer(text, start, end) if taken else ():
        i = bisect_right(taken, (part.start(), len(text))) - 1
        if i >= 0 and taken[i][1] >= part.end():
            out.append((at, part.start()))
            at = part.end()
    return [(a, b) for a, b in [*out, (at, end)] if b - a >= MIN_RANDOM_LENGTH]


def secret_spans(text: str, count_tokens) -> list[tuple[str, int, int]]:
    """Spans of one text, by start and then by kind.

    A random string that the patterns' spans cover completely is already reported and not repeated.
    """
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    taken: list[tuple[int, int]] = []
    for a, b in sorted((a, b) for _, a, b in spans):
        if taken and a <= taken[-1][1]:
            taken[-1] = taken[-1][0], max(taken[-1][1], b)
        else:
            taken.append((a, b))
    for m in CANDIDATE.finditer(text):
        for start, end in unreported(text, *m.span(), taken):
            spans += [("random", a, b) for a, b in random_spans(text, start, end, count_tokens)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(text: Column, tokenizer_dir: str = TOKENIZER_DIR) -> Column:
    """An array of ``(kind, start, end)`` structs for each text."""
    def scan(texts: pa.Array) -> pa.Array:
        count = load_counter(tokenizer_dir)
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py() or "", count)]
                for t in texts]
        return pa.array(rows, _SPANS)

    scan.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(scan, _SPANS_DDL)(text.cast("string"))


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER, tokenizer_dir: str = TOKENIZER_DIR) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by a placeholder, and ``n_chars``, if there, counted anew.

    Overlapping spans become one placeholder.  Texts without secrets stay as they are.
    """
    def clean(texts: pa.Array) -> pa.Array:
        count = load_counter(tokenizer_dir)
        found = (t.as_py() for t in texts)
        return pa.array([None if t is None else _redacted(t, secret_spans(t, count), placeholder) for t in found],
                        pa.string())

    clean.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    out = docs.withColumn("__clean", F.arrow_udf(clean, "string")(F.col("text").cast("string")))
    changed = ~F.col("__clean").eqNullSafe(F.col("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.char_length("__clean"))
                             .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.withColumn("text", F.col("__clean")).select(*docs.columns)


def _redacted(text: str, spans: list[tuple[str, int, int]], placeholder: str) -> str:
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], placeholder]
        done = max(done, end)
    return "".join([*out, text[done:]])


def secret_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every stored document: counts per kind, all spans, and a digest of the pattern spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", find_secrets(F.col("text")).alias("s"))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(F.filter("s", lambda s: s["kind"] != "random")).cast("binary"), 256)
                        .alias("base_sha256"), joined(F.col("s")).alias("spans"))
