"""Parsers that turn raw lines into typed rows plus a quarantine of bad lines.

Each parser is a narrow projection of Spark expressions (regex extraction,
``try_cast``, ``try_to_timestamp``), so it runs inside whole-stage codegen.
Delimited lines are split once for all fields; elsewhere the regex is evaluated
once for every field that a query uses. ``parse_*`` adds the typed columns and an ``accepted``
flag; ``*_records`` keeps accepted rows and ``*_quarantine`` the others with
their raw text. Redelivered copies of a message are removed on the record id.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.text import strip_controls

BEHAVIOR_COLUMNS = ["msg_id", "user_id", "item_id", "category_id", "behavior",
                    "ts", "received_at"]
ACCESS_COLUMNS = ["log_id", "server", "ip", "user_id", "ts", "method", "url"]
MEMBER_COLUMNS = ["line_id", "id", "name", "age"]

# Epoch seconds representable as a timestamp (years 0001 to 9999).
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799


# --- delimited records driven by a declared schema

_INT_BOUNDS = {"tinyint": 127, "smallint": 32767, "int": 2147483647,
               "bigint": 9223372036854775807}


@dataclass(frozen=True)
class FieldSpec:
    """One positional field of a delimited line.

    ``kind`` is ``"raw"`` (text kept exactly as given), ``"text"`` (trimmed of
    characters up to U+0020) or an integer SQL type such as ``"bigint"`` or
    ``"int"``: a base-10 integer, optionally signed, surrounded by nothing but
    such characters, that fits the type and lies in ``[lo, hi]`` if given.
    """
    name: str
    kind: str
    lo: int | None = None
    hi: int | None = None

    @property
    def is_integer(self) -> bool:
        return self.kind not in ("raw", "text")

    def bounds(self) -> tuple[int, int]:
        top = _INT_BOUNDS[self.kind]
        lo = -top - 1 if self.lo is None else max(self.lo, -top - 1)
        hi = top if self.hi is None else min(self.hi, top)
        return lo, hi

    def safe_digits(self) -> int:
        """Digits that any value may have and still lie within the bounds."""
        lo, hi = self.bounds()
        return max(len(str(min(-lo, hi))) - 1, 1)


_PAD = r"[\x00-\x20]*"


def delimited_pattern(fields: tuple[FieldSpec, ...], sep: str = ",",
                      strict: bool = False) -> str:
    """An anchored regex matching the leading ``fields`` of a line, with one
    capture group per field; later fields are allowed and ignored. A
    ``strict`` pattern admits only integers short enough to be in range."""
    q = re.escape(sep)
    parts = []
    for spec in fields:
        if not spec.is_integer:
            parts.append(f"([^{q}]*)")
        elif strict:
            parts.append(f"{_PAD}([+-]?0*[0-9]{{1,{spec.safe_digits()}}}){_PAD}")
        else:
            parts.append(f"{_PAD}([+-]?[0-9]+){_PAD}")
    return "^" + q.join(parts) + f"(?:{q}|$)"


def parse_delimited(raw: DataFrame, fields: tuple[FieldSpec, ...],
                    line_col: str = "line", sep: str = ",") -> DataFrame:
    """Type the leading fields of ``line_col`` by ``fields`` and add ``accepted``.

    One split gives all fields and leaves long trailing junk in one piece. Catalyst pushes a filter on ``accepted`` into the scan and
    inlines it there, so acceptance is decided by a single strict regex for
    almost every line; only lines it rejects are checked field by field for
    long but in-range integers.
    """
    line = F.col(line_col)
    pattern = delimited_pattern(fields, sep)
    strict = delimited_pattern(fields, sep, strict=True)
    pieces = F.split(line, re.escape(sep), len(fields) + 1)
    typed, checks = [], []
    for i, spec in enumerate(fields):
        value = F.get(pieces, F.lit(i))
        if spec.is_integer:
            lo, hi = spec.bounds()
            # The regex also ends a line before a Unicode line break, which a cast does not trim.
            value = F.coalesce(value.try_cast(spec.kind), F.regexp_extract(line, pattern, i + 1).try_cast(spec.kind))
            checks.append(value.between(lo, hi))
        typed.append((spec, value))
    loose_ok = line.rlike(pattern)
    for check in checks:
        loose_ok = loose_ok & check
    accepted = F.coalesce(line.rlike(strict) | loose_ok, F.lit(False))
    cols = []
    for spec, value in typed:
        # Fields of rejected lines may hold anything; they are never used.
        if spec.kind == "text":
            value = strip_controls(value)
        elif spec.is_integer:
            value = F.when(value.between(*spec.bounds()), value)
        cols.append(value.alias(spec.name))
    return raw.select("*", *cols, accepted.alias("accepted"))


# --- behaviour messages: user_id,item_id,category_id,behavior,epoch_seconds

BEHAVIOR_FIELDS = (FieldSpec("user_id", "bigint"), FieldSpec("item_id", "bigint"),
                   FieldSpec("category_id", "int"), FieldSpec("behavior", "text"),
                   FieldSpec("_seconds", "bigint", _MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS))


def parse_behavior(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Add user_id, item_id, category_id, behavior, ts and ``accepted``.

    A value is accepted when it has at least five comma fields and, after
    trimming characters up to U+0020, fields 1, 2 and 5 are base-10 BIGINTs,
    field 3 a base-10 INT; field 4 is any text (case kept). Extra fields are
    ignored. Field 5 is whole epoch seconds.
    """
    parsed = parse_delimited(raw, BEHAVIOR_FIELDS, value_col)
    seconds = F.col("_seconds")
    ts = F.timestamp_seconds(F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds))
    return parsed.withColumn("ts", ts).drop("_seconds")


def behavior_records(raw: DataFrame, where: Column | None = None,
                     columns: list[str] | None = None) -> DataFrame:
    """Accepted behaviour records, one per msg_id.

    ``where`` filters before de-duplication and ``columns`` prunes the
    projection, so only the needed, already-filtered rows are shuffled. Copies
    of one msg_id are identical, so filtering before de-duplicating is exact.
    """
    parsed = parse_behavior(raw).where(F.col("accepted"))
    if where is not None:
        parsed = parsed.where(where)
    cols = columns or BEHAVIOR_COLUMNS
    if "msg_id" not in cols:
        cols = ["msg_id", *cols]
    return parsed.select(*cols).dropDuplicates(["msg_id"])


def accepted_behavior(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted behaviour rows with redelivered copies still in place.

    For results that only count distinct values (users, items) a copy adds
    nothing, so skipping the de-duplication saves a shuffle of the records.
    """
    return parse_behavior(raw).where(F.col("accepted")).select(*columns)


def behavior_quarantine(raw: DataFrame) -> DataFrame:
    """Malformed behaviour messages, once per msg_id, with the raw value."""
    return (parse_behavior(raw).where(~F.col("accepted"))
            .select("msg_id", "value").dropDuplicates(["msg_id"]))


# --- access-log lines: ip user - d/M/yyyy:H:m:s zone METHOD url

# Token 4 must be day/month/year:hour:minute:second with a numeric month.
ACCESS_TIME_FORMAT = "d/M/yyyy:H:m:s VV"


ACCESS_LINE_PATTERN = (r"^([^ ]*) ([^ ]*) [^ ]* "
                       r"([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})"
                       r" [^ ]* ([^ ]*) ([^ ]*)(?: |$)")


def parse_access(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ip, user_id, ts, method, url and ``accepted`` to access-log rows.

    Lines are split at every single space (two spaces give an empty token). A
    line is accepted with at least seven tokens whose fourth is a real UTC
    date and time; tokens 1, 2, 6 and 7 (trimmed) are ip, user, method, url.
    One anchored regex finds the seven leading tokens.
    """
    def token(i: int):
        return F.regexp_extract(F.col(line_col), ACCESS_LINE_PATTERN, i)

    ts = F.try_to_timestamp(F.concat(token(3), F.lit(" UTC")), F.lit(ACCESS_TIME_FORMAT))
    parsed = raw.select(
        "*",
        strip_controls(token(1)).alias("ip"),
        strip_controls(token(2)).alias("user_id"),
        ts.alias("ts"),
        strip_controls(token(4)).alias("method"),
        strip_controls(token(5)).alias("url"),
    )
    return parsed.withColumn("accepted", F.coalesce(F.col("ts").isNotNull(), F.lit(False)))


def access_requests(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Accepted access-log rows (log_id is unique in the source)."""
    return parse_access(raw).where(F.col("accepted")).select(*(columns or ACCESS_COLUMNS))


def access_quarantine(raw: DataFrame) -> DataFrame:
    """Malformed access-log lines with log_id and the raw line."""
    return parse_access(raw).where(~F.col("accepted")).select("log_id", "line")


MEMBER_FIELDS = (FieldSpec("id", "int"), FieldSpec("name", "raw"), FieldSpec("age", "int"))


def member_records(raw: DataFrame) -> DataFrame:
    """Accepted ``id,name,age`` member lines: line_id, id, name, age."""
    return (parse_delimited(raw, MEMBER_FIELDS).where(F.col("accepted"))
            .select(*MEMBER_COLUMNS))


def member_quarantine(raw: DataFrame) -> DataFrame:
    """Rejected member lines with line_id and the raw line."""
    return parse_delimited(raw, MEMBER_FIELDS).where(~F.col("accepted")).select("line_id", "line")
