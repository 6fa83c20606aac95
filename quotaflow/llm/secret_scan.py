"""Secrets in texts: random strings, told from harmless ones by a random forest.

Candidates are long words with a digit, documented key formats, and whatever is assigned
to a credential word.  The forest weighs their length, how often
neighbouring characters change their kind, how much of them a dictionary covers, the
path of the text and the words before them.  It is trained from labelled findings with
Spark's own forest and then written out as a column expression, so texts are scanned
without leaving their rows and without any Python code on executors.
"""

from __future__ import annotations

import random
import re
import string
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.checkpoints import checkpoint_root

#: Documented formats of access keys: of cloud, code hosting, chat, payment and package services.
KEY_FORMAT = ("(?:AKIA|ASIA)[A-Z2-7]{16}|gh[pousr]_[A-Za-z0-9]{36}|glpat-[A-Za-z0-9_-]{20}|xox[abprs]-[A-Za-z0-9-]{20,}"
              "|AIza[A-Za-z0-9_-]{35}|[rs]k_(?:live|test)_[A-Za-z0-9]{24,}|npm_[A-Za-z0-9]{36}")
CREDENTIAL = "(?i:passw(?:or)?d|pwd|token|secret|api[_-]?key|credential|auth|bearer)"
#: What may follow a credential word in a name, as in DB_PASSWORD_PROD.
SUFFIX = r"(?:[_.-][A-Za-z0-9_.-]{1,16})?"
#: Up to the closing quote or, without quotes, to white space.  The first look behind is only a quick one.
ASSIGNED = (r"(?<=[=:][>\s\"'`]{0,4})(?:(?<=" + CREDENTIAL + SUFFIX + r"[\"'\]]{0,2}\s{0,2}[:=]{1,2}>?\s{0,2}[\"'`])[^\"'`\n]+(?=[\"'`])"
            r"|(?<=" + CREDENTIAL + SUFFIX + r"[\"'\]]{0,2}\s{0,2}[:=]{1,2}>?\s{0,2})(?![=:>])(?!(?i:bearer|basic)\s)[^\s\"'`]*[^\s\"'`.,;)]"
            r"|(?<=://[^\s:/@]{1,40}:)[^\s@/]+(?=@))")
#: An assigned value, the password in an address, a key, or a word part of 16 or more characters with a digit in it.
CANDIDATE = (ASSIGNED + "|(?<![A-Za-z0-9+/_-])(?:(?:" + KEY_FORMAT + ")(?![A-Za-z0-9+/_-])"
             "|(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+)")
#: Ordinary words of code, configuration and documents: what they cover of a string is not random.
DICTIONARY = (
    "access", "account", "admin", "array", "auth", "basic", "bearer", "boolean", "build", "cache", "change", "check", "class", "client",
    "commit", "config", "content", "count", "create", "customer", "data", "date", "debug", "default", "delete", "demo", "disabled", "dummy",
    "enabled", "error", "event", "example", "false", "field", "file", "filter", "format", "function", "github", "group", "header", "hidden",
    "image", "index", "input", "invalid", "item", "json", "label", "length", "level", "list", "local", "manager", "message", "method", "missing",
    "model", "module", "name", "none", "null", "number", "object", "optional", "order", "output", "package", "page", "parse", "password", "path",
    "placeholder", "print", "process", "product", "project", "public", "query", "read", "release", "remove", "report", "request", "required",
    "response", "result", "return", "sample", "schema", "search", "select", "server", "service", "session", "source", "state", "status", "string",
    "system", "table", "test", "text", "time", "title", "token", "true", "type", "undefined", "update", "user", "value", "version", "view",
    "widget", "window", "write", "your",
)
HARMLESS_PATH = r"(?i)(^|[/_.-])(test|tests|example|examples|docs|fixture|fixtures|sample|samples|vendor|lock)([/_.-]|$)"
CREDENTIAL_WORD = "(?:" + CREDENTIAL + SUFFIX + r"[^A-Za-z0-9]{0,6}|://[^\s:/@]{1,40}:)$"
#: A value right after an equals sign, a quote or a colon without a space is meant as it stands; after others a word may be prose.
TIGHT = r"[=\"'`:]$"
HARMLESS_WORD = r"(?i)(commit|revision|sha\d*|md5|checksum|digest|etag|uuid|guid|order|card|isbn|hash)[^A-Za-z0-9]{0,6}$"
UUID = "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
FEATURES = ("length", "changes", "vowels", "digits", "uppers", "others", "hex", "covered", "format", "uuid", "harmless_path", "credential_word",
            "tight", "harmless_word")
MASK = "[SECRET]"
LEAST_SHARE = 0.5
#: Characters before a candidate in which its neighbouring words are looked for.
NEIGHBOURHOOD = 40


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.char_length(text)


def candidates(text: Column, path: Column) -> Column:
    """The candidates of a text in order, each with its place and features; none for a null text."""
    text, path = F.coalesce(text, F.lit("")), F.coalesce(path, F.lit(""))
    found, between = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.split(text, CANDIDATE, -1)
    harmless = F.when(path.rlike(HARMLESS_PATH), 1.0).otherwise(0.0)

    def described(word: Column, n: Column) -> Column:
        before = F.right(F.get(between, n), F.lit(NEIGHBOURHOOD))
        rest = F.regexp_replace(F.lower(word), "|".join(DICTIONARY), "")
        return F.struct(
            word.alias("secret"), before.alias("before"),
            F.char_length(word).cast("double").alias("length"),
            _share(word, "[0-9](?=[A-Za-z])|[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])").alias("changes"),
            _share(word, "(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])").alias("vowels"),
            _share(word, "[0-9]").alias("digits"), _share(word, "[A-Z]").alias("uppers"),
            _share(word, "[^A-Za-z0-9]").alias("others"), _share(word, "[0-9a-f]").alias("hex"),
            (1 - F.char_length(rest) / F.char_length(word)).alias("covered"),
            F.when(word.rlike(f"^(?:{KEY_FORMAT})$"), 1.0).otherwise(0.0).alias("format"), F.when(word.rlike(f"^{UUID}$"), 1.0).otherwise(0.0).alias("uuid"),
            harmless.alias("harmless_path"), F.when(before.rlike(TIGHT), 1.0).otherwise(0.0).alias("tight"),
            F.when(before.rlike(CREDENTIAL_WORD), 1.0).otherwise(0.0).alias("credential_word"),
            F.when(before.rlike(HARMLESS_WORD), 1.0).otherwise(0.0).alias("harmless_word"))

    return F.when(text.rlike(CANDIDATE), F.transform(found, described))


def findings(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate: ``secret``, ``before`` and the features."""
    return docs.select(F.explode(candidates(F.col("text"), F.col(path))).alias("c")).select("c.*")


def rule_labels(found: DataFrame) -> DataFrame:
    """Findings with a ``label`` from rules that are certain; the others are left out.

    For use where nobody has labelled findings.  A documented key format, or a string of
    six or more characters assigned to a credential word, is a secret (1).  Other digits
    or UUIDs alone, a string after a harmless word, one that ordinary words mostly cover, a
    call or a reference, and a single word after a colon and a space are not (0).
    """
    secret, assigned = F.col("secret"), F.col("credential_word") == 1
    prose = secret.rlike(r"^[A-Za-z]?[a-z]*$|^[A-Z]+$") & (F.col("tight") == 0)
    label = (
        F.when(F.col("format") == 1, 1.0)
        .when((secret.rlike(f"^(?:[0-9]+|{UUID})$") & ~assigned) | (F.col("harmless_word") == 1) | (F.col("covered") >= 0.5), 0.0)
        .when(prose | secret.rlike(r"^[$%{<]+[A-Za-z]|^[A-Za-z_.]+[(\[]"), 0.0).when(assigned & (F.col("length") >= 6), 1.0)
    )
    return found.withColumn("label", label).where("label IS NOT NULL")


def known_findings(spark: SparkSession, each: int = 40, seed: int = 11) -> DataFrame:
    """Labelled findings of every kind that the rules know, ``each`` of a kind.

    All values are made up.  A corpus may hold few kinds of secrets or none, and a forest
    trained on these as well has met them all.
    """
    rng = random.Random(seed)
    small, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    hexes, mixed = digits + "abcdef", small + upper + digits

    def some(letters: str, n: int) -> str:
        return "".join(rng.choices(letters, k=n))

    def uuid() -> str:
        return "-".join(some(hexes, n) for n in (8, 4, 4, 4, 12))

    def spoken() -> str:
        return "".join(some("bcdfghklmnprstvw", 1) + some("aeiou", 1) + some("lmnrst", i % 2) for i in range(rng.randrange(3, 6)))

    def word() -> str:
        return rng.choice(DICTIONARY)

    kinds = [
        (1, lambda: "key " + rng.choice(("AKIA", "ASIA")) + some(upper + "234567", 16)), (1, lambda: "use " + "ghp_" + some(mixed, 36)),
        (1, lambda: "glpat-" + some(mixed, 20)), (1, lambda: "slack " + "xoxb-" + some(digits, 12) + "-" + some(mixed, 24)),
        (1, lambda: "AIza" + some(mixed, 35)), (1, lambda: "sk_" + "live_" + some(mixed, 24)), (1, lambda: "npm_" + some(mixed, 36)),
        (1, lambda: "Authorization: Bearer " + some(mixed, 40)), (1, lambda: f'api_key: "{some(small, 24)}"'),
        (1, lambda: "password=" + some(small, rng.randrange(6, 14))), (1, lambda: "password=" + spoken()), (1, lambda: f'secret = "{spoken()}"'), (1, lambda: "DB_PASSWORD_PROD=" + some(small, 6) + some(digits, 2) + some(small, 5)),
        (1, lambda: f"postgres://admin:{some(mixed, rng.randrange(7, 20))}@db.host/x"), (1, lambda: f'secret = "{some(hexes, 40)}"'),
        (1, lambda: "token=" + uuid()), (0, lambda: "git commit " + some(hexes, 40)), (0, lambda: "sha256: " + some(hexes, 64)),
        (0, lambda: "the id " + uuid() + " was"), (0, lambda: uuid()), (0, lambda: "card " + some(digits, 16)), (0, lambda: "call " + some(digits, 18)),
        (0, lambda: f"see {word()}_{word()}_{word()}_{some(digits, 2)}"), (0, lambda: f"password: {word()}"), (0, lambda: "token: " + some(small, 8)),
        (0, lambda: f"token = {word()}({word()})"), (0, lambda: f"password=${{{word().upper()}}}"), (0, lambda: f'secret="{word()}"'),
    ]
    rows = [(make(), float(label)) for label, make in kinds for _ in range(each)]
    made = spark.createDataFrame(rows, "text string, label double")
    return made.select(F.explode(candidates(F.col("text"), F.lit(""))).alias("c"), "label").select("c.*", "label")


class SecretForest:
    """A trained forest; ``share`` gives the part of its trees that call a candidate a secret."""

    def __init__(self, trees: list[str]) -> None:
        self.trees = trees

    @classmethod
    def fit(cls, labelled: DataFrame, trees: int = 31, depth: int = 5, seed: int = 7) -> SecretForest:
        """Train from findings with ``label`` 0 or 1; without any, no candidate is a secret.

        The findings are stored first, as training goes over them several times.
        """
        checkpoint_root(labelled.sparkSession)
        rows = labelled.where("label IS NOT NULL").select(F.col("label").cast("double").alias("label"), F.array(*FEATURES).alias("features")).checkpoint()
        rows = rows.withColumn("features", array_to_vector("features"))
        if rows.isEmpty():
            return cls(["\nPredict: 0.0"])
        model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, maxMemoryInMB=64).fit(rows)
        return cls([t.toDebugString for t in model.trees])

    @classmethod
    def of_corpus(cls, docs: DataFrame, path: str = "source") -> SecretForest:
        """Train from what the rules say of the corpus, and from made-up findings of every kind."""
        return cls.fit(rule_labels(findings(docs, path)).unionByName(known_findings(docs.sparkSession)))

    def share(self, candidate: Column) -> Column:
        def vote(tree: str) -> Column:
            lines = iter(tree.splitlines()[1:])

            def node() -> Column:
                line = next(lines).strip()
                if line.startswith("Predict:"):
                    return F.lit(float(line.split(":")[1]))
                feature, value = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
                below = node()
                next(lines)
                return F.when(candidate[FEATURES[int(feature)]] <= float(value), below).otherwise(node())

            return node()

        return reduce(Column.__add__, map(vote, self.trees)) / len(self.trees)


def scan(docs: DataFrame, forest: SecretForest, path: str = "source") -> DataFrame:
    """One row per secret: ``doc_id``, ``place`` (its number among the text's candidates), ``secret`` and ``share``."""
    found = docs.select("doc_id", F.posexplode(candidates(F.col("text"), F.col(path))).alias("place", "c"))
    return found.select("doc_id", "place", "c.secret", forest.share(F.col("c")).alias("share")).where(F.col("share") >= LEAST_SHARE)


def mask_secrets(docs: DataFrame, forest: SecretForest, path: str = "source") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask, and ``n_chars`` counted anew where one was.

    Texts without secrets, nulls among them, stay as they are, and so does every row.
    """
    text = F.col("text")
    kept = F.transform(candidates(text, F.col(path)), lambda c: F.when(forest.share(c) >= LEAST_SHARE, MASK).otherwise(c["secret"]))
    between = F.split(text, CANDIDATE, -1)
    joined = F.array_join(F.transform(between, lambda part, n: F.concat(part, F.coalesce(F.get(kept, n), F.lit("")))), "")
    masked = F.when(text.rlike(CANDIDATE), joined).otherwise(text)
    changed = docs.withColumn("text", masked)
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn("n_chars", F.when(F.col("text").contains(MASK), F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
