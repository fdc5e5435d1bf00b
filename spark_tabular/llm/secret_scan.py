"""Secrets in texts: a broad search, and a random forest that removes its false positives.

The search finds every long token with a digit, known key formats, and every value assigned to a name like ``password``.
Most such tokens are harmless (order numbers, digests, identifiers). The forest tells them apart by length,
character transitions, how much of the token dictionary words cover, where the text comes from, and
the words before the token. It learns from labelled findings, and from other values put in their places.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.common import read_table, saved

NAMES = r"passw(?:or)?d|passphrase|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential"
#: A whole setting's name up to its value. Each name starts in one place and is read once, however long it is.
SETTING = re.compile(r"(?<![\w.-])([\w.-]++)[\"']?\s*+[:=]\s*+[\"']?")
VALUE = re.compile(r"[^\s\"'<>]{6,}")
LONG = re.compile(r"(?<![\w+/.@=-])[A-Za-z0-9+/_-]{16,}={0,2}(?![\w@])")
NAME = re.compile(NAMES, re.IGNORECASE)
LETTERS = re.compile(r"[^\W\d_]+")
#: Words before a token that speak for other kinds of long tokens.
HARMLESS = ("sha", "sha1", "sha256", "md5", "hash", "commit", "digest", "uuid", "id", "order", "invoice", "card", "isbn", "version", "checksum")
#: Parts of a path or source name that hold examples.
EXAMPLES = ("test", "tests", "example", "examples", "sample", "fixture", "fixtures", "mock", "docs")
#: Formats that their issuers define, so that a match is a secret, and writings that never are one.
SECRET_FORMAT = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[0-9A-Za-z_-]{35})$"
HARMLESS_FORMAT = r"^([0-9]+|[0-9]{1,4}([-/_][0-9]{1,4})+|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[a-z]+([-_/][a-z]+)+[-_/]?[0-9]*)$"
#: Values that stand where a secret would, or say something about it.
PLACEHOLDERS = ("disabled", "enabled", "required", "optional", "missing", "invalid", "expired", "unknown", "default", "undefined", "changeme", "placeholder", "redacted", "example",
                "your_password", "your-token-here", "xxxxxxxx", "********", "${PASSWORD}", "{{secret}}", "$TOKEN_VALUE", "os.environ", "process.env")
PLACEHOLDER = r"(?i)^(" + "|".join(w for w in PLACEHOLDERS if w.isalpha()) + r"|your[_-].*|x{4,}|[*.]{4,}|\$\{?[a-z_]+\}?|\{\{.*|os\.environ.*|process\.env.*)[.,;:!?)]*$"

FEATURES = ("length", "transitions", "digits", "upper", "variety", "coverage", "path_depth", "example_path", "named", "assigned", "quoted", "harmless")


def _coverage(token: str, words: frozenset[str]) -> float:
    """The share of a token that dictionary words of three to twelve letters cover, longest first."""
    covered = 0
    for part in LETTERS.findall(token.lower()):
        at = 0
        while at < len(part):
            size = next((n for n in range(min(12, len(part) - at), 2, -1) if part[at:at + n] in words), 0)
            covered += size
            at += size or 1
    return covered / len(token)


def token_shape(token: str, words: frozenset[str]) -> list[float]:
    """The features that a token has anywhere: the first six of ``FEATURES``."""
    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in token]
    return [float(len(token)), sum(a != b for a, b in zip(kinds, kinds[1:])) / len(token), kinds.count("0") / len(token), kinds.count("A") / len(token),
            len(set(token)) / len(token), _coverage(token, words)]


def token_features(text: str, start: int, end: int, path: str, words: frozenset[str], named: bool = False) -> list[float]:
    """The numbers the forest sees, in the order of ``FEATURES``. ``named``: it is the value of a name like ``password``."""
    before = text[max(0, start - 40):start]
    near = re.findall(r"[\w-]+", before.lower())[-3:]
    parts = re.split(r"[/\\._-]+", path.lower())
    return [*token_shape(text[start:end], words), float(path.count("/")), float(any(p in EXAMPLES for p in parts)),
            float(named or any(NAME.search(w) for w in near)), float(named or before.rstrip(" \"'")[-1:] in ("=", ":") and before != ""), float(before[-1:] in ("'", '"') and before != ""),
            float(any(w in HARMLESS for w in near))]


def find_tokens(text: str) -> Iterator[tuple[int, int, bool]]:
    """Start and end of each possible secret, and whether it is the value of a name like ``password``."""
    values = []
    if NAME.search(text):
        for m in SETTING.finditer(text):
            if NAME.search(m[1]) and (value := VALUE.match(text, m.end())) and (not values or value.start() >= values[-1][1]):
                values.append((*value.span(), True))
    at = 0
    for m in LONG.finditer(text):
        while at < len(values) and values[at][1] <= m.start():
            yield values[at]
            at += 1
        if (at == len(values) or values[at][0] >= m.end()) and (any(c.isdigit() for c in m[0]) or re.match(SECRET_FORMAT, m[0])):
            yield *m.span(), False
    yield from values[at:]


def findings(docs: DataFrame, words: list[str], key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Every possible secret: ``key``, ``start``, ``end`` (in characters), ``token`` and ``features``."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf("array<struct<start:long,end:long,token:string,features:array<double>>>")
    def scan(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = frozenset(shared.value)
        for texts, paths in batches:
            yield pd.Series([[{"start": s, "end": e, "token": t[s:e], "features": token_features(t, s, e, p or "", known, named)} for s, e, named in find_tokens(t)] if t else []
                             for t, p in zip(texts, paths)], dtype=object)

    return docs.select(F.col(key).alias(key), F.explode(scan(F.col(text), F.col(path).cast("string"))).alias("f")).select(key, "f.*")


def _feature(name: str) -> Column:
    return F.element_at("features", FEATURES.index(name) + 1)


def label_by_format(found: DataFrame) -> DataFrame:
    """The findings with ``secret`` 1 or 0 where their writing settles the matter, else null.

    Issuers' key formats are secrets. So are values assigned to a password or the like, unless they are
    placeholders or consist of dictionary words. Other plain numbers, dates, UUIDs and hyphenated words are not.
    """
    letters = F.length(F.regexp_replace("token", r"\P{L}", ""))
    plain = ~F.col("token").rlike("[0-9]") & (letters > 0) & (F.round(_feature("coverage") * F.length("token")) >= letters)
    secret = (F.when(F.col("token").rlike(SECRET_FORMAT), 1).when(F.col("token").rlike(PLACEHOLDER), 0)
              .when((_feature("named") > 0) & (_feature("assigned") > 0), F.when(plain, 0).otherwise(1)).when(F.col("token").rlike(HARMLESS_FORMAT), 0))
    return found.withColumn("secret", secret)


def made_up_findings(spark: SparkSession, words: list[str], size: int = 400) -> DataFrame:
    """``features`` and ``secret`` of random keys, passwords, numbers and identifiers in typical places.

    They teach the forest both kinds, also where a corpus holds findings of one kind only.
    """
    random, known = Random(17), frozenset(words)
    letters, hexadecimal = string.ascii_letters + string.digits, "0123456789abcdef"
    draw = lambda alphabet, n: "".join(random.choices(alphabet, k=n))
    keys = [lambda: "AKIA" + draw(string.ascii_uppercase + string.digits, 16), lambda: "ghp_" + draw(letters, 36), lambda: "AIza" + draw(letters, 35),
            lambda: draw(letters + "+/", random.randrange(20, 60)), lambda: draw(hexadecimal, 32), lambda: draw(letters + "!#$%", random.randrange(8, 16))]
    plain = [lambda: draw(string.digits, random.randrange(16, 24)), lambda: "-".join(draw(hexadecimal, n) for n in (8, 4, 4, 4, 12)), lambda: draw(hexadecimal, random.choice([32, 40, 64])),
             lambda: f"{draw(string.ascii_uppercase, 3)}-{draw(string.digits, 4)}-{draw(string.digits, 8)}"]
    rows = []
    for i in range(size):
        for named, place in ((True, "password = "), (True, 'api_key: "'), (True, "secret_token="), (False, "")):
            # Without a name beside it, only a known format makes a secret.
            token = keys[i % (6 if named else 3)]()
            rows.append((token_features(place + token, len(place), len(place) + len(token), "src/app", known, named), 1))
        for place in ("invoice ", "commit ", "order id: ", "the number "):
            token = plain[i % 4]()
            rows.append((token_features(place + token, len(place), len(place) + len(token), "www", known), 0))
        token = PLACEHOLDERS[i % len(PLACEHOLDERS)]
        rows.append((token_features("password: " + token, 10, 10 + len(token), "src/app", known, True), 0))
    return spark.createDataFrame(rows, "features array<double>, secret int")


def with_other_values(labelled: DataFrame, words: list[str]) -> DataFrame:
    """``labelled``, and every assigned secret twice more with another value in its place.

    One is harmless: a placeholder or a dictionary word. The other is a short password, such a word with
    digits in it. So the forest can't go by the place alone, even where a corpus assigns nothing but keys.
    """
    known, plain = frozenset(words), [w for w in words if len(w) >= 6][:1000]
    harmless = [*PLACEHOLDERS * max(1, len(plain) // len(PLACEHOLDERS)), *plain]
    short = [f"{w[:4 + i % 5]}{i * 7 % 10 ** (1 + i % 4)}{w[:i % 3]}" for i, w in enumerate(w for w in harmless if w.isalpha())]
    rows = [(i, kind, token_shape(w, known)) for kind, values in enumerate((harmless, short)) for i, w in enumerate(values)]
    shapes = F.broadcast(labelled.sparkSession.createDataFrame(rows, "number int, kind int, shape array<double>"))
    places = labelled.where((F.col("secret") == 1) & (_feature("named") > 0) & (_feature("assigned") > 0)).withColumn("kind", F.explode(F.array(F.lit(0), F.lit(1))))
    places = places.withColumn("number", F.pmod(F.xxhash64("features", "start"), F.when(F.col("kind") == 0, len(harmless)).otherwise(len(short))).cast("int"))
    other = places.join(shapes, ["kind", "number"]).withColumn("features", F.concat("shape", F.slice("features", 7, len(FEATURES) - 6))).withColumn("secret", F.col("kind"))
    return labelled.unionByName(other.select(labelled.columns))


def dictionary(docs: DataFrame, text: str = "text", size: int = 5000) -> list[str]:
    """The ``size`` words of three to twelve letters that the most documents use."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(?<![\p{L}\p{N}])(\p{L}{3,12})(?![\p{L}\p{N}])")))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(size).collect()]


def keep_secrets(found: DataFrame, labelled: DataFrame, min_score: float = 0.5, sample: int = 20_000) -> DataFrame:
    """``found`` without false positives, with the forest's ``score``.

    ``labelled`` has ``features`` and ``secret`` (1 or 0, else it isn't used); about ``sample`` rows of each kind are used. Without
    both kinds there is nothing to learn: all findings stay, with a null score.
    """
    labelled = labelled.where("secret is not null")
    sizes = {r.secret: r["count"] for r in labelled.groupBy("secret").count().collect()}
    if set(sizes) != {0, 1}:
        return found.withColumn("score", F.lit(None).cast("double"))
    draw = F.pmod(F.xxhash64(F.lit("secret"), *labelled.columns), F.lit(1 << 30)) / float(1 << 30)
    rows = labelled.where(draw < F.when(F.col("secret") == 1, sample / sizes[1]).otherwise(sample / sizes[0]))
    forest = RandomForestClassifier(featuresCol="vector", labelCol="secret", numTrees=40, maxDepth=8, seed=11)
    model = forest.fit(rows.select(array_to_vector("features").alias("vector"), "secret"))
    scored = model.transform(found.withColumn("vector", array_to_vector("features")))
    return scored.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= min_score).select(*found.columns, "score")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, one row each: ``doc_id``, ``start``, ``end`` and ``score``.

    The forest learns from the documents' own findings, as far as their format settles what they
    are, and from made-up ones. The secrets themselves aren't returned. Null texts hold none; a repeated
    document repeats its findings.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    words = dictionary(docs)
    # The tokens themselves are never written.
    found = saved(label_by_format(findings(docs, words)).drop("token"), "possible-secrets")
    labelled = with_other_values(found.where("secret is not null"), words).select("features", "secret").unionByName(made_up_findings(spark, words))
    return keep_secrets(found.drop("secret"), saved(labelled, "labelled-secrets")).select("doc_id", "start", "end", "score")
