"""Find licence names, grants and identifiers in texts, with SQL functions only.

Few texts mention a licence, so the work narrows in steps: a cheap pattern picks
texts with a licence-like word, their own words pick the rules whose keyword
occurs, and only those rules' expressions run.  A detection is dropped if its
words lie inside those of another of the same or a higher priority.

Null texts are empty.  All positions count words from 0.  Equal rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import read_documents
from tessera.llm.license_signatures import SIGNATURES
from tessera.operators.relational import quoted

# Words are runs of digits, ASCII letters and anything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Phrases that are always counted and labelled, whatever covers them.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Every signature contains one of these.
HINT = r"(?i)licen[cs]|gpl|(?<![a-z0-9])cc(?![a-z0-9])|" + "|".join((
    "afl", "antlr", "apache", "apsl", "beer", "bsd", "bsl", "busl", "cc0", "cddl", "commercial", "commons", "confidential", "domain", "endorse",
    "epl", "eupl", "evil", "exception", "gfdl", "historical", "lppl", "misrepresented", "mpl", "nasa", "odbl", "ofl", "openrail", "osl", "permission",
    "psf", "redistribution", "rights", "sspl", "wtfpl", "datagrid", "artistic"))
PRIORITY_SCORES = (0.4, 0.7, 0.95)


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _rules(signatures: str) -> str:
    """SQL for a map from keyword to its rules."""
    by_keyword: dict[str, list[str]] = {}
    for line in signatures.strip().splitlines():
        label, priority, keyword, pattern = line.split(" ", 3)
        rule = (f"named_struct('label', {_text(label)}, 'priority', {int(priority)}, 'base', {str(pattern in PHRASES).lower()}, "
                f"'pattern', {_text(f'(?<= )(?:{pattern})(?= )')})")
        by_keyword.setdefault(keyword, []).append(rule)
    return "map(" + ", ".join(f"{_text(k)}, array({', '.join(rules)})" for k, rules in by_keyword.items()) + ")"


def _let(name: str, value: str, body: str) -> str:
    """SQL that computes ``value`` once and uses it by ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _running(values: str, combine: str) -> str:
    """SQL for what ``combine`` makes of each element of an array and all before it, in steps that double the distance.

    ``combine`` has places for two values, and must not mind their order or grouping.
    """
    both = combine.format("x", "s[j - shiftleft(1, step)]")
    return _let("v", values, f"aggregate(sequence(0, length(bin(size(v))) - 1), v, (s, step) -> "
                             f"transform(s, (x, j) -> if(j >= shiftleft(1, step), {both}, x)))")


def _places(signatures: str) -> str:
    """SQL for all places where a rule matches the array ``w`` of words, in order; longer and stronger ones first."""
    spaces = lambda s: f"(length({s}) - length(replace({s}, ' ', '')))"
    kind = "array<struct<first:int,until:int,rank:int,label:string,base:boolean>>"
    # A match's last word is numbered by the spaces up to its end.
    ends = _running(f"transform(m.hits, (hit, i) -> {spaces('m.gaps[i]')} + {spaces('hit')})", "{0} + {1}")
    place = (f"named_struct('first', ends[i] - 1 - {spaces('hit')}, 'until', -ends[i], 'rank', -r.priority, 'label', r.label, 'base', r.base)")
    walk = _let("ends", ends, f"cast(transform(m.hits, (hit, i) -> {place}) as {kind})")
    per_rule = _let("m", "named_struct('hits', regexp_extract_all(t, r.pattern, 0), 'gaps', split(t, r.pattern, -1))", walk)
    rules = _let("known", _rules(signatures), "flatten(transform(array_intersect(w, map_keys(known)), k -> known[k]))")
    return _let("t", "concat(' ', array_join(w, ' '), ' ')", f"array_sort(flatten(transform({rules}, r -> {per_rule})))")


# Keeps places that no earlier place of the same or a higher priority covers.  Places are sorted by first word, longest first.
_UNCOVERED = _let(
    "reach", _running("transform(places, p -> named_struct('e1', -p.until, 'e2', if(p.rank <= -2, -p.until, 0), 'e3', if(p.rank = -3, -p.until, 0)))",
                      "named_struct('e1', greatest({0}.e1, {1}.e1), 'e2', greatest({0}.e2, {1}.e2), 'e3', greatest({0}.e3, {1}.e3))"),
    """transform(
        filter(places, (p, i) -> i = 0 or -p.until > case p.rank when -1 then reach[i - 1].e1 when -2 then reach[i - 1].e2 else reach[i - 1].e3 end),
        p -> named_struct('label', p.label, 'priority', -p.rank, 'first', p.first, 'until', -p.until))""")


def scan_licenses(docs: DataFrame, text: str = "text", signatures: str = SIGNATURES) -> DataFrame:
    """All rows with ``n_words``, ``phrases`` and ``detections``, which replace columns of those names.

    ``phrases`` are all places of ``PHRASES`` (``label``, ``first``), and
    ``detections`` the places left of all signatures (``label``, ``priority``,
    ``first`` word and the word after the last).
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    value = F.coalesce(quoted(text).cast("string"), F.lit(""))
    words = F.when(value.rlike(HINT), F.regexp_extract_all(F.translate(value, capitals, capitals.lower()), F.lit(WORD), F.lit(0)))
    found = docs.withColumn("n_words", F.regexp_count(value, F.lit(WORD)).cast("long")).withColumn("__words", words)
    places = F.expr(f"if(size(__words) > 0, {_let('w', '__words', _places(signatures))}, null)")
    found = found.withColumn("places", places).drop("__words")
    return (found.withColumn("phrases", F.expr("transform(filter(places, p -> p.base), p -> struct(p.label, p.first))"))
            .withColumn("detections", F.expr(_UNCOVERED)).drop("places"))


def _joined_labels(*arrays: str) -> Column:
    labels = [F.coalesce(F.transform(a, lambda p: p.label), F.array().cast("array<string>")) for a in arrays]
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")


def license_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence mentions in every document: places of the common phrases, all labels, and the strength of the best detection."""
    scans = scan_licenses(read_documents(spark, tables_dir).select("doc_id", "text"))
    strongest = F.array_max(F.transform("detections", lambda d: d.priority))
    starts = F.transform("phrases", lambda p: p["first"].cast("long"))
    return scans.select(
        "doc_id", "n_words", F.coalesce(F.when(F.size("phrases") >= 0, F.size("phrases")), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), _joined_labels("phrases").alias("base_labels"),
        _joined_labels("phrases", "detections").alias("labels"),
        F.coalesce(F.element_at(F.array(*map(F.lit, PRIORITY_SCORES)), strongest), F.lit(0.0)).alias("score"))
