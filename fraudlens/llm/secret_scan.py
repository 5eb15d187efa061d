"""Credentials in texts: known forms, and strings that look drawn at random.

Known forms are found by pattern. Other long strings of letters and digits are read in
the narrowest encoding that fits (hexadecimal, base 32 or base 64) and tested for
randomness: chi-squared tests of uniform symbols and of the mix of small letters, capitals and
the rest, runs tests around the middle of the alphabet and between those kinds, and a test of
serial correlation. Identifiers and paths fail such tests, keys pass them.

Short strings fail less easily, and a corpus may hold many more names than keys. So the
strings that pass are reported apart for each band of lengths, and only where the false ones
expected among them stay below a rate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import store, whole_row
from fraudlens.session import read_table

ASSIGNED = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
#: A long string with a digit and a letter, not part of a longer one.
ENCODED = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"
)
#: Kind, pattern, and what a text must hold for the pattern to leave a long enough match.
KNOWN = (
    ("assign", ASSIGNED, r"(?i)(?:password|passwd|secret|token|api_?key)"),
    ("access", ACCESS_KEY, r"AKIA[A-Z0-9]{14}"),
    ("hex", HEX, HEX),
)
RANDOM = "random"
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: A string passes if chance gives symbols as uneven as its own this often at least.
LEAST_CHANCE = 0.05
#: Share of ordinary names taken to pass all the same. Of 77,000 names made of words, dates and
#: numbers none did.
NAMES_PASSING = 0.001


def _matches(text: Column, pattern: str, needs: str) -> Column:
    """Matches as ``start``, ``stop`` (code points, end exclusive) and ``value``, in order."""
    found = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")),
    )
    none = F.expr("cast(array() as array<struct<start:int,stop:int,value:string>>)")
    placed = F.aggregate(
        F.filter(found, lambda x: x["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("out")),
        lambda done, x: F.struct(
            (done["at"] + x["gap"] + F.length(x["value"])).alias("at"),
            F.concat(
                done["out"],
                F.array(
                    F.struct(
                        (done["at"] + x["gap"]).alias("start"),
                        (done["at"] + x["gap"] + F.length(x["value"])).alias("stop"),
                        x["value"].alias("value"),
                    )
                ),
            ).alias("out"),
        ),
    )
    return F.when(text.rlike(needs), placed["out"]).otherwise(none)


def _two_sided(z: Column) -> Column:
    """Chance of a standard normal value at least as far from 0 (error below 0.0003)."""
    x = F.abs(z)
    return 2 / (1 + F.exp(F.least(0.07056 * x * x * x + 1.5976 * x, F.lit(300.0))))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _by_kind(value: Column, alphabet: str, n: Column) -> Column:
    """Least p-value of how many symbols are small letters, capitals or others, and how they alternate."""
    kinds = "".join("a" if c.islower() else "A" if c.isupper() else "0" for c in alphabet)
    shares = {kind: kinds.count(kind) / len(kinds) for kind in sorted(set(kinds))}
    change = 1 - sum(p * p for p in shares.values())
    both = sum(p * (1 - p) ** 2 for p in shares.values()) - change**2

    def tests(seen: Column) -> Column:
        count = lambda kind: n - F.length(F.replace(seen, F.lit(kind), F.lit("")))
        chi = sum((F.pow(count(kind) - n * p, F.lit(2.0)) / (n * p) for kind, p in shares.items()), F.lit(0.0))
        mix = F.exp(-chi / 2) if len(shares) == 3 else _two_sided(F.sqrt(chi))
        changes = F.length(F.regexp_replace(seen, r"(.)\1+", "$1")) - 1
        spread = F.sqrt((n - 1) * (change * (1 - change)) + 2 * (n - 2) * both)
        return F.least(mix, _two_sided((changes - (n - 1) * change) / spread))

    return _bound(F.translate(value, alphabet, kinds), tests)


def _battery(value: Column, alphabet: str) -> Column:
    """Five times the smallest p-value of the tests, 1 at most: small if not random."""
    k, half = len(alphabet), len(alphabet) // 2
    n = F.length(value).cast("double")
    counts = [F.length(value) - F.length(F.replace(value, F.lit(c), F.lit(""))) for c in alphabet]
    chi = F.aggregate(F.array(*counts), F.lit(0.0), lambda s, c: s + c * c) * k / n - n
    df = k - 1.0
    cube = (F.pow(F.greatest(chi, F.lit(0.0)) / df, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / (2 / (9 * df)) ** 0.5
    uniform = F.when(cube > 0, _two_sided(cube) / 2).otherwise(1 - _two_sided(cube) / 2)

    sides = F.translate(value, alphabet, "0" * half + "1" * half)
    high = n - F.length(F.replace(sides, F.lit("1"), F.lit("")))
    changes = [n - F.length(F.replace(sides, F.lit(x), F.lit(""))) for x in ("01", "10")]
    runs = 1 + (changes[0] + changes[1]) / 2
    mean = 2 * high * (n - high) / n + 1
    spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-9)))
    run_test = F.when((high == 0) | (high == n), F.lit(0.0)).otherwise(_two_sided((runs - mean) / spread))

    middle = (k - 1) / 2
    places = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(alphabet), c) - 1 - middle)
    length = F.size(places)
    products = F.zip_with(F.slice(places, 1, length - 1), F.slice(places, 2, length - 1), lambda a, b: a * b)
    total = F.aggregate(products, F.lit(0.0), lambda s, x: s + x)
    serial = _two_sided(total / ((k * k - 1) / 12) / F.sqrt(n - 1))
    return F.least(5 * F.least(uniform, run_test, serial, _by_kind(value, alphabet, n)), F.lit(1.0))


def _tested(text: Column) -> Column:
    """Encoded strings with their length band, and whether they pass the tests."""

    def test(x: Column) -> Column:
        plain = F.translate(F.rtrim(x["value"], F.lit("=")), "-_", "+/")
        p = _bound(
            plain,
            lambda v: F.when(v.rlike("^[0-9a-fA-F]+$"), _bound(F.lower(v), lambda low: _battery(low, ALPHABETS["hex"])))
            .when(v.rlike("^[A-Z2-7]+$"), _battery(v, ALPHABETS["base32"]))
            .otherwise(_battery(v, ALPHABETS["base64"])),
        )
        band = F.floor(2 * F.log2(F.length(plain).cast("double"))).cast("int")
        passed = p >= LEAST_CHANCE
        return F.struct(x["start"].alias("start"), x["stop"].alias("stop"), band.alias("band"), passed.alias("passed"))

    return F.transform(_matches(text, ENCODED, ENCODED), test)


def _reported_bands(tested: DataFrame, rate: float) -> list[int]:
    """Length bands in which most strings that pass are random.

    Of the strings that aren't random, the known share of names passes. A band is reported if
    these are no more than ``rate`` of all that pass. There are few bands, whatever the table.
    """
    bands = tested.select(F.explode("tested").alias("x")).groupBy("x.band")
    found = []
    for row in bands.agg(F.count("*").alias("all"), F.count_if("x.passed").alias("passed")).collect():
        names = max(0.0, row["all"] - row["passed"] / (1 - LEAST_CHANCE))
        if row["passed"] and NAMES_PASSING * names <= rate * row["passed"]:
            found.append(row["band"])
    return found


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05, keep: Column | None = None) -> DataFrame:
    """Spans of likely credentials in each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``
    and ``secrets``, an array of ``start``, ``rank``, ``stop``, ``kind`` in order of
    start: ``assign`` (a named value of 12 or more characters), ``access`` (an access key
    id), ``hex`` (16 or more hexadecimal digits) and ``random`` (any other string that
    passes the tests and overlaps none of those). Positions are code points, ends
    exclusive. Null and empty texts have none; an empty table gives an empty result.
    With ``keep``, a named column of ``docs``, that column takes the place of ``doc_id``.
    """
    keep = F.col("doc_id") if keep is None else keep
    text = F.coalesce("text", F.lit(""))

    def known(rank: int, kind: str, pattern: str, needs: str) -> Column:
        found = _matches(text, pattern, needs)
        if kind == "assign":
            found = F.filter(found, lambda x: F.length(F.regexp_extract(x["value"], ASSIGNED, 2)) >= 12)
        if kind == "access":
            found = F.filter(found, lambda x: F.length(x["value"]) >= 18)
        return F.transform(
            found,
            lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["stop"].alias("stop"), F.lit(kind).alias("kind")),
        )

    base = F.concat(*[known(i, *row) for i, row in enumerate(KNOWN)])
    scanned = store(docs.select(keep, base.alias("base"), _tested(text).alias("tested")), "secrets")
    bands = _reported_bands(scanned, false_discovery_rate)

    def passes(x: Column) -> Column:
        return x["passed"] & x["band"].isin(bands) & ~F.exists("base", lambda b: (b["start"] < x["stop"]) & (x["start"] < b["stop"]))

    added = F.transform(
        F.filter("tested", passes),
        lambda x: F.struct(x["start"].alias("start"), F.lit(len(KNOWN)).alias("rank"), x["stop"].alias("stop"), F.lit(RANDOM).alias("kind")),
    )
    return scanned.select(scanned.columns[0], F.array_sort(F.concat("base", added)).alias("secrets"))


def _listed(secrets: Column) -> Column:
    """The spans as ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def documents_with_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers and places of the credentials in every document."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(F.filter("secrets", lambda x: x["kind"] != RANDOM)).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
        count(RANDOM).alias("n_random"),
    )


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with each run of overlapping spans replaced by ``mark``."""
    done = F.aggregate(
        secrets,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["stop"]).alias("at"),
            F.when(x["start"] < s["at"], s["out"])
            .otherwise(F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mark)))
            .alias("out"),
        ),
    )
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` with credentials blanked out in the text and ``n_chars`` set anew.

    No row is dropped; texts without credentials, null ones too, stay as they are.
    """
    found = find_secrets(docs, keep=whole_row(docs))
    text = F.col("row.text")
    clean = F.when(F.size("secrets") > 0, redact(text, F.col("secrets"))).otherwise(text)
    found = found.select("row", clean.alias("text"))
    anew = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[anew.get(name, F.col("row")[name]).alias(name) for name in docs.columns])
