"""Detect credentials in text and pair their parts using only built-in Spark SQL functions.

A credential has up to three parts: an identifier, a secret and an endpoint. *Strong* kinds are
high-confidence matches and are always reported. *Weak* kinds, such as a username, a short
password or a URL, are reported only when a complementary part is nearby.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

MAX_PAIR_DISTANCE = 300


class Detector(NamedTuple):
    """A regex whose leftmost, non-overlapping matches are candidates of one kind."""

    kind: str
    role: str
    pattern: str
    # Prefilter: every match contains one of these substrings, so texts with none are skipped.
    needs: tuple[str, ...] = ("",)


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
_HOST = r"[\w.-]*\w(?::\d{1,5})?"

ASSIGNMENT = Detector(
    "assign",
    "secret",
    rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}({_VALUE}+)",
    (":", "="),
)
ACCESS_KEY = Detector("access", "identifier", r"AKIA[A-Z0-9]{14,}", ("AKIA",))
HEX = Detector("hex", "secret", r"[0-9a-f]{16,}")
STRONG_DETECTORS = (ASSIGNMENT, ACCESS_KEY, HEX)

# Minimum value lengths for an assignment to be classified as strong or as a `short_secret`.
_STRONG_VALUE, _SHORT_VALUE = 12, 4
_SHORT_SECRET = "short_secret"
_NAMED_SECRET = Detector(
    "named_secret",
    "secret",
    r"(?i)(?:pwd|passphrase|(?:secret_?access|secret|private|account)_?key)"
    rf"{_ASSIGNMENT_OPERATOR}{_VALUE}{{4,}}",
    (":", "="),
)
_URL_PASSWORD = Detector(
    "url_password",
    "secret",
    r"(?<=:)(?=[^\s/@]{1,128}@)(?<=://[^\s:/@]{0,64}:)[^\s/@]+",
    ("://",),
)
_BARE_SECRET = Detector("bare_secret", "secret", r"[A-Za-z0-9+/_-]{32,}={0,2}")
_IDENTIFIER = Detector(
    "identifier",
    "identifier",
    r"(?i:user_?(?:name|id)?|login|(?:client|app|account|access_?key)_?(?:id|sid|name))"
    rf"{_ASSIGNMENT_OPERATOR}[\w.@-]*\w"
    r"|ASIA[A-Z0-9]{16}"
    r"|(?<=://)[^\s:/@]{1,64}(?=:[^\s/@]{1,128}@)",
)
_ENDPOINT = Detector(
    "endpoint",
    "endpoint",
    rf"\b[a-z][a-z0-9+]{{1,20}}://(?![^\s/@]{{1,200}}@){_HOST}"
    rf"|(?<=@)(?<=://[^\s/@]{{1,200}}@){_HOST}"
    rf"|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}(?![a-z0-9+]{{2,21}}://){_HOST}"
    r"|\b(?:\d{1,3}\.){3}\d{1,3}:\d{2,5}",
)
# A scope ends at a blank line, a `---` line or a `[section]` header.
_SCOPE_BREAK = Detector(
    "break", "break", r"\n[\t\r ]*+(?:---|\[[^\]\n]{1,80}\])?[\t\r ]*+(?=\n)", ("\n",)
)

_SECRET_DETECTORS = (ASSIGNMENT, HEX, _NAMED_SECRET, _URL_PASSWORD, _BARE_SECRET)
# These detectors run only on texts that contain a candidate secret.
_CONTEXT_DETECTORS = (_IDENTIFIER, _ENDPOINT, _SCOPE_BREAK)
# Tie-break order for spans with the same start offset.
KINDS = (
    *(detector.kind for detector in STRONG_DETECTORS),
    _SHORT_SECRET,
    *(
        d.kind
        for d in (_NAMED_SECRET, _URL_PASSWORD, _BARE_SECRET, _IDENTIFIER, _ENDPOINT)
    ),
)


def scan_credentials(docs: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Scan each row's full text and return its ``doc_id`` and credential ``spans``.

    A span has a ``start`` and an exclusive ``end`` (zero-based code point offsets), a ``kind``, a
    ``role``, and the ``partner_start`` of the nearest complementary part, if any. Two parts are
    complementary if exactly one is a secret, they share a scope, and they are zero to ``reach``
    code points apart. Ties go to the earlier part.

    Spans are sorted by start and then by `KINDS`. Null and empty texts have no spans. Duplicate
    rows and rows with a null ID each get their own result. Only offsets are shuffled, never text.
    """
    scanned = materialize(_scan_candidates(docs))
    candidates = _locate_candidates(scanned)
    paired = candidates.join(
        _find_nearest_partners(candidates, reach), ["row", "start", "kind"], "left"
    )
    findings = paired.filter(_is_strong() | F.col("partner_start").isNotNull())

    precedence = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("precedence")
    span = F.struct("start", precedence, "end", "kind", "role", "partner_start")
    spans_by_row = findings.groupBy("row").agg(
        F.array_sort(F.collect_list(span)).alias("spans")
    )
    spans = F.transform(
        F.coalesce("spans", F.array()), lambda x: x.dropFields("precedence")
    )
    return scanned.join(spans_by_row, "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def _is_strong() -> Column:
    return F.col("kind").isin([detector.kind for detector in STRONG_DETECTORS])


def _scan_candidates(docs: DataFrame) -> DataFrame:
    """Assign row IDs and extract candidate matches, each with its length and preceding gap."""
    text = F.col("text")

    def extract_matches(detector: Detector, should_scan: Column) -> Column:
        may_match = F.exists(
            F.lit(list(detector.needs)), lambda substring: text.contains(substring)
        )
        matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
        return F.when(should_scan & may_match, matches).otherwise(F.array())

    has_secret = sum(F.size(detector.kind) for detector in _SECRET_DETECTORS) > 0
    with_matches = (
        docs.select("doc_id", text.cast("string").alias("text"))
        .withColumns(
            {
                d.kind: extract_matches(d, text.isNotNull())
                for d in (ACCESS_KEY, *_SECRET_DETECTORS)
            }
        )
        .withColumns(
            {d.kind: extract_matches(d, has_secret) for d in _CONTEXT_DETECTORS}
        )
    )
    candidates = F.concat(
        *map(_measure_matches, (ACCESS_KEY, *_SECRET_DETECTORS, *_CONTEXT_DETECTORS))
    )
    return with_matches.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        candidates.alias("candidates"),
    )


def _measure_matches(detector: Detector) -> Column:
    """Build a candidate struct for each match, including its length and preceding gap.

    Spark does not return match offsets, so the gaps come from splitting on the same pattern.
    """

    def build_candidate(match: Column, gap: Column) -> Column:
        return F.struct(
            F.lit(detector.kind).alias("detector"),
            _classify_match(detector, match).alias("kind"),
            F.lit(detector.role).alias("role"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
        )

    num_matches = F.size(detector.kind)
    gaps = F.slice(F.split("text", detector.pattern), 1, num_matches)
    return F.when(
        num_matches > 0, F.zip_with(detector.kind, gaps, build_candidate)
    ).otherwise(F.array())


def _classify_match(detector: Detector, match: Column) -> Column:
    """Return the kind of a match, or null if it fails detector-specific validation."""
    if detector is ASSIGNMENT:
        value_length = F.length(F.regexp_extract(match, ASSIGNMENT.pattern, 2))
        strong_kind = F.when(value_length >= _STRONG_VALUE, ASSIGNMENT.kind)
        return strong_kind.when(value_length >= _SHORT_VALUE, _SHORT_SECRET)
    if detector is _BARE_SECRET:
        has_mixed_chars = (
            match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")
        )
        return F.when(has_mixed_chars, detector.kind)
    return F.lit(detector.kind)


def _locate_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per candidate with its offsets and scope.

    Weak secrets contained in another secret are dropped.
    """
    detector_window = Window.partitionBy("row", "detector").orderBy("pos")
    with_offsets = (
        scanned.select("row", F.posexplode("candidates"))
        .select("row", "pos", "col.*")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(detector_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter(F.col("kind").isNotNull())
    )
    doc_window = Window.partitionBy("row").orderBy("start", F.desc("end"), "pos")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_secret = F.col("role") == "secret"
    is_break = F.col("role") == _SCOPE_BREAK.role
    max_secret_end = F.coalesce(
        F.max(F.when(is_secret, F.col("end"))).over(preceding_window), F.lit(0)
    )
    is_nested = is_secret & ~_is_strong() & (F.col("end") <= max_secret_end)
    return (
        with_offsets.withColumns(
            {
                "scope": F.count_if(is_break).over(preceding_window),
                "is_repeat": is_nested,
            }
        )
        .filter(~is_break & ~F.col("is_repeat"))
        .select("row", "scope", "start", "end", "kind", "role")
    )


def _find_nearest_partners(candidates: DataFrame, reach: int) -> DataFrame:
    """Find the nearest complementary part for each candidate.

    The interval join is implemented as an equi-join on bins of ``reach`` code points. A partner
    ends shortly before a candidate starts or starts shortly after it ends, so probing four bins
    finds every possible partner, regardless of text length or candidate count.
    """
    start_bin, end_bin = (
        F.floor(F.col(name) / max(reach, 1)) for name in ("start", "end")
    )
    is_secret = F.col("role") == "secret"

    def explode_bins(*bins: Column) -> Column:
        return F.explode(F.array_distinct(F.array(*bins))).alias("cell")

    probe_bins = explode_bins(start_bin - 1, start_bin, end_bin, end_bin + 1)
    probes = candidates.select("*", (~is_secret).alias("side"), probe_bins)
    partners = candidates.select(
        "row",
        "scope",
        is_secret.alias("side"),
        explode_bins(start_bin, end_bin),
        F.col("start").alias("partner_start"),
        F.col("end").alias("partner_end"),
    )
    gap = F.greatest(
        F.col("partner_start") - F.col("end"), F.col("start") - F.col("partner_end")
    )
    return (
        probes.join(partners, ["row", "scope", "side", "cell"])
        .filter(gap.between(0, reach))
        .groupBy("row", "start", "kind")
        .agg(
            F.min(F.struct(gap, "partner_start"))["partner_start"].alias(
                "partner_start"
            )
        )
    )
