"""Finding passwords, keys and other secrets in texts, with DataFrame operations only.

Some secrets have a known shape. The rest are told from ordinary identifiers by two
character Markov models, one of random strings and one of ordinary identifiers: a long run
of characters is a secret if the first model explains it much better than the second. Both
models are shares of neighbouring characters, learned from labelled samples by one grouped
aggregation whose result is bounded by the alphabet. Half of each share is known beforehand,
from a list of typical names and from even chances: so a path is no secret in a corpus that has
no other, and a larger corpus of the same kind gives the same verdicts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import bind

ASSIGN = (
    r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
_PART = r"(?:[A-Za-z]{2,}+[0-9]{0,4}+|[0-9]{1,4}+)"
#: Words, paths and hyphenated names whose parts are words or short numbers.
LONG_NAME = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{14})[+/_=-]*+" + _PART + r"(?:[+/_=-]++" + _PART + r")*+[+/_=-]*+(?![A-Za-z0-9+/_=-])"
)
KINDS = ("assign", "access", "hex", "random")
RANDOM = KINDS.index("random")
#: Shortest assigned value that counts.
VALUE_CHARS = 6
#: Least log-likelihood ratio, in all and per pair of characters.
LEAST_RATIO, LEAST_MEAN_RATIO = 12.0, 0.5

ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPANS = "array<struct<start:int,kind:int,end:int>>"

#: Ordinary names of many kinds: paths, web addresses, identifiers, dates, ruled lines.
TYPICAL_NAMES = """
docs/reference/configuration/options src/main/java/org/example/service/UserAccountController
usr/local/share/applications/default home/user/projects/website/public/images/header-background
lib/python3/site-packages/requests/adapters var/log/nginx/access-2024-03-18 etc/systemd/system/network-online
blog/2019/07/24/how-to-build-a-simple-web-server news/2021/11/05/markets-close-higher-after-quiet-week
en-us/products/category/kitchen-and-dining/page/12 api/v2/customers/1024/orders/latest/items
assets/fonts/open-sans-v15-latin-regular wp-content/uploads/2016/09/family-photo-1024x768
tests/unit/test_parser_with_empty_input build/release/x86_64-linux-gnu/bin examples/chapter-03/exercise-07
research/development/quality/marketing/finance his/her/their/your/own and/or/not/but/either/both
state-of-the-art-machine-learning-methods up-to-date-list-of-frequently-asked-questions
step-by-step-guide-for-beginners-part-2 once-in-a-lifetime-opportunity well-known-text-representation
max_number_of_retries_per_request get_current_user_profile_by_id number_of_items_in_stock_2020
DEFAULT_CONNECTION_TIMEOUT_SECONDS is_valid_email_address_or_phone_number utf8_general_ci_collation
getElementsByTagNameAndClass AbstractApplicationContextFactoryBean convertBase64StringToByteArray
invoice-2023-000145-final-version meeting-notes-2022-06-30-draft-3 backup_2018-12-31_23-59-00
2020-01-01/2020-12-31 1998-2004-2010-2016 report_q3_2017_revised_v4 ISO-8859-1-encoded-text
key=value-pairs width=device-width name=example+page=10+sort=date a+b=c x=y+z+10
-------------------- ==================== ____________________ 00000000000000000000
""".split()
#: Part of each chance that is known before any sample is seen.
KNOWN_SHARE = 0.5
#: Pairs of characters that the frequency of single ones counts for, after each character.
SINGLE_WEIGHT = 8


def _known_chances() -> dict[tuple[bool, str], float]:
    """Chance of each pair's second character after its first, in random strings and in typical names."""
    names = [name.lower() for name in TYPICAL_NAMES]
    pairs = Counter(name[i : i + 2] for name in names for i in range(len(name) - 1))
    single = Counter("".join(names))
    # Upper and lower case are one character here, so letters come up twice as often.
    even = {x: 2 if x.isalpha() else 1 for x in ALPHABET}
    chances = {}
    for a in ALPHABET:
        row = sum(pairs[a + b] for b in ALPHABET)
        for b in ALPHABET:
            alone = (single[b] + 1) / (single.total() + len(ALPHABET))
            chances[False, a + b] = (pairs[a + b] + SINGLE_WEIGHT * alone) / (row + SINGLE_WEIGHT)
            chances[True, a + b] = even[b] / sum(even.values())
    return chances


def character_pairs(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, from ``samples(sample, random)``.

    Upper and lower case count alike. The chances found in the samples are averaged with the
    known ones, whatever the number of samples; characters that no sample has keep the known
    ones. Null samples and labels and samples of one character are left out.
    """
    text = F.lower("sample")
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda i: F.substring(text, i, F.lit(2))))
    counts = (
        samples.filter("random is not null and length(sample) > 1").select("random", pair.alias("pair")).groupBy("random", "pair").count()
    )
    # At most two rows per pair of characters of the alphabet.
    counted = counts.filter(F.col("pair").rlike(f"^[{ALPHABET[:-1]}-]{{2}}$")).collect()
    seen = {(row["random"], row["pair"]): row["count"] for row in counted}

    rows = {(random, a): sum(seen.get((random, a + b), 0) for b in ALPHABET) for random in (True, False) for a in ALPHABET}
    before = _known_chances()

    def chance(random: bool, first: str, second: str) -> float:
        known, row = before[random, first + second], rows[random, first]
        found = seen.get((random, first + second), 0) / row if row else known
        return log(KNOWN_SHARE * known + (1 - KNOWN_SHARE) * found)

    return [chance(True, a, b) - chance(False, a, b) for a in ALPHABET for b in ALPHABET]


def corpus_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Labelled samples for a corpus: its long names as ordinary, digests of its ids as random strings."""
    digest = F.sha2(F.coalesce(F.col(id_col).cast("string"), F.lit("")), 256)
    names = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(LONG_NAME), F.lit(0))).alias("sample"), F.lit(False).alias("random"))
    strings = docs.select(F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("sample"), F.lit(True).alias("random"))
    return names.unionByName(strings)


def _matches(text: Column, pattern: str, kind: int, holds: Column | None, keep: Callable[[Column], Column]) -> Column:
    """Spans of leftmost, non-overlapping matches, from what the text is cut into between them."""

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + x["size"]).alias("end"))
        return F.struct(
            (start + x["size"]).alias("at"), F.when(x["keep"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans")
        )

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kept = F.transform(holds if holds is not None else found, keep)
    sized = F.zip_with(found, kept, lambda x, ok: F.struct(F.length(x).alias("size"), ok.alias("keep")))
    cut = F.zip_with(
        F.split(text, pattern), sized, lambda gap, x: F.struct(F.length(gap).alias("gap"), F.coalesce(x["size"], F.lit(0)).alias("size"), F.coalesce(x["keep"], F.lit(False)).alias("keep"))
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(cut, start, place, lambda x: x["spans"])).otherwise(F.array().cast(SPANS))


def _looks_random(ratios: list[float]) -> Callable[[Column], Column]:
    table = F.lit([float(x) for x in ratios])

    def code(x: Column) -> Column:
        return F.instr(F.lit(ALPHABET), x) - 1

    def total(codes: Column) -> Column:
        ratio = F.aggregate(
            codes,
            F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
            lambda done, x: F.struct(
                x.alias("last"),
                (done["sum"] + F.when(done["last"] >= 0, F.get(table, done["last"] * len(ALPHABET) + x)).otherwise(0.0)).alias("sum"),
            ),
            lambda done: done["sum"],
        )
        return bind(ratio, lambda r: (r >= LEAST_RATIO) & (r >= LEAST_MEAN_RATIO * (F.size(codes) - 1)))

    return lambda text: bind(F.transform(F.filter(F.split(F.lower(text), ""), lambda x: x != ""), code), total)


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """All secrets of a text, as an array of ``start``, ``kind`` (index in ``KINDS``) and ``end``.

    Positions are in characters, ends exclusive, in order of start and kind. Random strings
    that overlap a secret of known shape are not listed again. Null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    always = lambda x: F.lit(True)
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(1))
    assigned = _matches(text, ASSIGN, 0, values, lambda x: F.length(x) >= VALUE_CHARS)
    keys = F.sort_array(F.concat(_matches(text, ACCESS, 1, None, always), _matches(text, HEX, 2, None, always)))
    other = _matches(text, CANDIDATE, RANDOM, None, _looks_random(ratios))
    found = F.struct(assigned.alias("assigned"), keys.alias("keys"), other.alias("other"))
    return bind(
        found,
        lambda x: F.sort_array(F.concat(x["assigned"], x["keys"], _apart(_apart(x["other"], x["assigned"]), x["keys"]))),
    )


def _apart(spans: Column, known: Column) -> Column:
    """The ``spans`` that overlap none of ``known``; both are in order.

    Sorted together, the k-th span at place i has i - k known ones before it, so only the last
    of them and the next one are looked at. Assigned values are disjoint, and keys of a known
    shape never reach beyond the run of characters that they stand in, so that is enough.
    """
    ordered = F.transform(F.sort_array(F.concat(known, spans)), lambda x, i: F.struct(x.alias("span"), i.alias("at")))

    def free(x: Column, k: Column) -> Column:
        meets = lambda y: F.coalesce((y["end"] > x["span"]["start"]) & (y["start"] < x["span"]["end"]), F.lit(False))
        return ~meets(F.get(known, x["at"] - k - 1)) & ~meets(F.get(known, x["at"] - k))

    return F.filter(F.filter(ordered, lambda x: x["span"]["kind"] == RANDOM), free)["span"]


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def secret_report(docs: DataFrame, samples: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its secrets, counted and listed.

    ``n_assign``, ``n_access`` and ``n_hex`` count the secrets of known shape, ``base_sha256``
    is the digest of their list, and ``spans`` lists all as ``kind:start:end``, joined by
    commas (empty if none). Repeated rows stay; other columns are ignored.
    """
    found = docs.select(id_col, secret_spans(F.col(text_col), character_pairs(samples)).alias("found"))
    of_kind = lambda k: F.size(F.filter("found", lambda x: x["kind"] == k)).cast("long")
    return found.select(
        id_col,
        *(of_kind(k).alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(_listed(F.filter("found", lambda x: x["kind"] < 3)), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def redact_secrets(docs: DataFrame, samples: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; texts without one stay as they are."""
    text = F.col(text_col)

    def without(spans: Column) -> Column:
        def skip(done: Column, x: Column) -> Column:
            before = F.substring(text, done["at"] + 1, F.greatest(x["start"] - done["at"], F.lit(0)))
            marked = F.when(x["start"] >= done["at"], F.concat(done["text"], before, F.lit(mark))).otherwise(done["text"])
            return F.struct(F.greatest(done["at"], x["end"]).alias("at"), marked.alias("text"))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
        ended = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
        return F.when(F.size(spans) > 0, F.aggregate(spans, start, skip, ended)).otherwise(text)

    return docs.withColumn(text_col, bind(secret_spans(text, character_pairs(samples)), without))
