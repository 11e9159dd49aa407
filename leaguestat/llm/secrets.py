"""Secrets left in documents: candidates by pattern, false alarms removed by a random forest.

A candidate is a run of 16 or more key characters with a digit in it, any value
of six or more characters assigned to a name with a secret word in it, or a
password as long in a link.  The forest looks at its length, how it passes between letters, digits and cases,
how much of it dictionary words cover, the document's path and the words next
to it.  It is trained from labelled findings: reviewed ones, or
``example_findings`` where there are none yet.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_RUN = r"[A-Za-z0-9_+/.\-]{16,}={0,2}"
#: The same with a digit, tried only where a run begins.
HAS_CANDIDATE = r"(?<![A-Za-z0-9_+/.\-])(?=[A-Za-z_+/.\-]*+[0-9])[A-Za-z0-9_+/.\-]{16}"
#: A link's password and what stands before it.
LINK_LOGIN, LINK_PASSWORD = r"://[^\s:/@]*+:", r"[^\s/?#\"'`<>\p{Cntrl}]{6,}(?=@)"
#: A name with a secret word and its sign, then the value: quoted, or up to white space; or the two parts of a link.
ASSIGNED = (
    r"(?i)((?:key|token|secret|passw|pwd|auth|credential|bearer)[\w\-]*+[\"'\]]{0,2}\s{0,3}(?:=>|:=|==?|:)\s{0,3}"
    r"(?:(?:bearer|basic)\s+)?+[\"'`]?+)"
    rf"(?![\w+.\-]*+{LINK_LOGIN}{LINK_PASSWORD})"
    r"((?<=\")[^\s\"][^\"\p{Cntrl}]{5,}(?=\")|(?<=')[^\s'][^'\p{Cntrl}]{5,}(?=')|(?<=`)[^\s`][^`\p{Cntrl}]{5,}(?=`)"
    r"|(?<=[\"'`])[^\s\"'`]{6,}(?=\s|$)"
    r"|(?<![\"'`])(?![\w\-]*+\s+[=:])[^\s\"'`\p{Cntrl}][^\s\p{Cntrl}]{4,}[^\s\p{Cntrl}\"'`,;.)\]}])"
    rf"|({LINK_LOGIN})({LINK_PASSWORD})")
#: Words that make up names, placeholders and paths rather than keys.
DICTIONARY = (
    "access", "account", "api", "build", "change", "client", "com", "config", "data", "default", "demo", "dummy",
    "enter", "example", "file", "foo", "here", "home", "http", "index", "insert", "key", "local", "main", "mail",
    "my", "name", "page", "password", "placeholder", "project", "release", "sample", "secret", "server", "service",
    "src", "test", "the", "token", "user", "version", "www", "xxxx", "your")
SECRET_WORDS = r"(?i)key|token|secret|passw|pwd|auth|credential|bearer"
OTHER_ID_WORDS = r"(?i)commit|sha\d|md5|checksum|digest|hash|uuid|order|phone|tel|card|isbn|version|build"
EXAMPLE_PATHS = r"(?i)test|example|sample|fixture|mock|doc"
FEATURES = ("length", "digits", "capitals", "digit_turns", "case_turns", "common_pairs", "variety", "covered",
            "hexadecimal", "parts", "example_path", "assigned", "secret_word", "other_id_word", "symbols", "spaces", "code",
            "password_word")
LEAST_SCORE = 0.5
EXAMPLES = 6000


def _assigned_values(docs: DataFrame) -> DataFrame:
    """The candidates of (doc_id, path, text) that are assigned to a name with a secret word, or stand in a link."""
    # Every second piece is a value.
    marked = F.regexp_replace(F.translate("text", "\u0001", "?"), F.lit(ASSIGNED), F.lit("$1$3\u0001$2$4\u0001"))
    pieces = docs.filter(F.col("text").rlike(ASSIGNED)).select("doc_id", "path", F.split(marked, "\u0001").alias("pieces"))
    counted = pieces.withColumn("spaces", F.transform("pieces", lambda piece: F.regexp_count(piece, F.lit(r"\s+"))))
    values = counted.select("doc_id", "path", "pieces", "spaces", F.posexplode("pieces").alias("n", "finding")).filter("n % 2 = 1")
    word = F.aggregate(F.slice("spaces", F.lit(1), F.col("n")), F.lit(0), lambda total, k: total + k)
    near = F.regexp_extract(F.right(F.get("pieces", F.col("n") - 1), F.lit(200)), r"(?:\S+\s+){0,2}\S*$", 0)
    # Key runs with a digit are candidates already.
    return values.filter(~(F.col("finding").rlike(f"^{KEY_RUN}$") & F.col("finding").rlike("[0-9]"))).select(
        "doc_id", "path", word.alias("word"), F.regexp_replace(near, r"\s+", " ").alias("before"), "finding")


def find_candidates(docs: DataFrame, path: str | None = "source") -> DataFrame:
    """(doc_id, path, word, before, finding): every candidate of every text, with the words before it.

    ``word`` numbers the white-space separated words of the text from 0.  Null
    and empty texts have no candidates; a null path reads as empty.
    """
    where = F.coalesce(F.col(path).cast("string"), F.lit("")) if path in docs.columns else F.lit("")
    whole = docs.select("doc_id", where.alias("path"), F.col("text").cast("string").alias("text"))
    likely = whole.filter(F.col("text").rlike(HAS_CANDIDATE))
    words = likely.withColumn("words", F.split("text", r"\s+")).select(
        "doc_id", "path", "words", F.posexplode("words").alias("word", "written"))
    near = F.concat_ws(" ", F.get("words", F.col("word") - 2), F.get("words", F.col("word") - 1))
    runs = (words.filter(F.col("written").rlike(HAS_CANDIDATE))
            .select("doc_id", "path", "word", near.alias("near"), "written",
                    F.explode(F.regexp_extract_all("written", F.lit(KEY_RUN), F.lit(0))).alias("finding"))
            .filter(F.col("finding").rlike("[0-9]")))
    before = F.concat_ws(" ", "near", F.expr("substring(written, 1, locate(finding, written) - 1)"))
    return runs.select("doc_id", "path", "word", before.alias("before"), "finding").unionByName(_assigned_values(whole))


def _share(text: str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.length(text)


def with_features(findings: DataFrame) -> DataFrame:
    """The columns of FEATURES beside those of ``findings`` (finding, before, path)."""
    flag = lambda name, pattern: F.coalesce(F.col(name).rlike(pattern), F.lit(False)).cast("double")
    uncovered = F.regexp_replace(F.lower("finding"), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    return findings.withColumns({
        "length": F.length("finding").cast("double"),
        "digits": _share("finding", "[0-9]"),
        "capitals": _share("finding", "[A-Z]"),
        "digit_turns": _share("finding", "[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "case_turns": _share("finding", "[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "common_pairs": _share("finding", "(?i)th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|ed|is|it|al|ar|st"),
        "variety": F.size(F.array_distinct(F.split("finding", ""))) / F.length("finding"),
        "covered": 1 - F.length(uncovered) / F.length("finding"),
        "hexadecimal": flag("finding", "^([0-9a-f]+|[0-9A-F]+)$"),
        "parts": _share("finding", r"[/.\-_]"),
        "example_path": flag("path", EXAMPLE_PATHS),
        "assigned": flag("before", r"[=:]\s*[\"']?$"),
        "secret_word": flag("before", SECRET_WORDS),
        "other_id_word": flag("before", OTHER_ID_WORDS),
        "symbols": _share("finding", r"[^\w\s/.\-]"),
        "spaces": _share("finding", r"\s"),
        "code": flag("finding", r"\w[(\[]|^[<{$%]|[a-z]\.[a-z]"),
        "password_word": flag("before", rf"(?i)passw|pwd|{LINK_LOGIN}$"),
    })


def example_findings(spark: SparkSession, rows: int = EXAMPLES) -> DataFrame:
    """(finding, before, path, label): labelled findings made up from common key and id formats.

    They stand in for reviewed findings.  None is a real credential: the
    characters are digests of row numbers.
    """
    digest = F.sha2(F.col("id").cast("string"), 512)
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "")
    turn = lambda salt, *values: F.element_at(F.array(*[F.lit(v) for v in values]),
                                              (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(values))) + 1).cast("int"))
    named = turn("name", 'token = "', "api_key=", 'secret: "', "password = ", "auth_token: ", 'key="')
    login = turn("login", 'password = "', "password: ", "passwd=", "pwd: '", 'DB_PASSWORD="', "password=", 'secret = "')
    asked = turn("asked", "author: ", "password: ", "keyword: ", "token = ", "key: ", 'secret = "', 'password = "', "auth: ")
    common = turn("common", "hunter", "Dragon", "summer", "Purple", "monkey", "Winter", "sunshine", "coffee", "Tiger")
    sign = turn("sign", "!", "@", "$", "#", "%", "-", "&", "*")
    link = turn("link", "postgres://bob:", "see https://ann:", "mysql://root:", "URL=redis://:", "ftp://guest:")
    number = F.pmod(F.xxhash64("id"), F.lit(997)).cast("string")
    plain = turn("word", "see ", "from the ", "id ", "and ", "file ", "")
    kinds = [  # finding, words before it, label
        (F.substring(digest, 1, 40), named, 1),
        (F.substring(mixed, 1, 32), named, 1),
        (F.concat(F.lit("AKIA"), F.substring(F.upper(mixed), 1, 16)), turn("aws", "aws ", "key ", 'id = "'), 1),
        (F.concat(F.lit("ghp_"), F.substring(mixed, 1, 36)), turn("git", "token ", "use ", "auth: "), 1),
        (F.concat(F.lit("sk_live_"), F.substring(mixed, 1, 24)), named, 1),
        (F.substring(digest, 1, 40), turn("sum", "commit ", "sha1: ", "checksum = ", "digest "), 0),
        (F.substring(F.translate(digest, "abcdef", "012345"), 1, 16), plain, 0),
        (F.concat(F.lit("your-api-key-here-"), F.substring(digest, 1, 2)), named, 0),
        (F.concat(F.lit("/home/user/project/src/file"), F.substring(digest, 1, 2), F.lit(".txt")), plain, 0),
        (F.concat(F.lit("example.user."), F.substring(F.translate(digest, "abcdef", "012345"), 1, 2),
                  F.lit("mail.example.com")), plain, 0),
        (F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
                     F.substring(digest, 17, 12)), turn("uuid", "uuid ", "order ", "id: "), 0),
        (F.concat(common, number, sign, F.substring(mixed, 1, 3)), login, 1),
        (F.concat(F.substring(mixed, 1, 4), sign, F.substring(mixed, 5, 5)), login, 1),
        (F.concat(common, sign, turn("second", "Horse", "river", "Stone", "cloud"), sign), login, 1),
        (F.concat(common, number), login, 1),
        (F.concat(common, sign, turn("third", "!", "!!", "1", "?")), login, 1),
        (F.concat(common, number, F.substring(mixed, 1, 2)), link, 1),
        (F.concat(F.substring(mixed, 1, 6), sign, F.substring(mixed, 7, 3)), link, 1),
        (turn("default", "password", "postgres", "${DB_PASSWORD}", "changeme", "$PASSWORD", "example", "your-password"), link, 0),
        (F.translate(F.substring(mixed, 1, 24), "0123456789", "qZxKvWjYpR"), named, 1),
        (turn("value", "required", "optional", "Jonathan", "password", "undefined", "important", "disabled", "function",
              "Elizabeth", "string", "nothing", "changed", "always", "Williams", "primary", "between"), asked, 0),
        (F.concat(turn("call", "get_token(", 'os.environ["', "config.get('", "self.", "${", "<your-", "request.form["),
                  turn("name2", "token", "DB_PASSWORD", "user_key", "secret", "password"), turn("end", ")", "]", "}", ">", "")),
         asked, 0),
        (F.concat_ws(" ", turn("ask", "Enter", "Please give", "This is", "Forgot"), turn("whose", "your", "the", "a new"),
                     turn("what", "password", "key for the door", "name of the author", "token")), asked, 0),
        (F.concat(number, turn("unit", "-01-05", "00000", ".5000", ",000,000")), turn("count", "key: ", "token = ", "tokens: "), 0),
    ]
    made = F.array(*[F.struct(f.alias("finding"), b.alias("before"), F.lit(y).alias("label")) for f, b, y in kinds])
    return spark.range(rows).select(
        F.element_at(made, (F.col("id") % len(kinds) + 1).cast("int")).alias("made"),
        turn("path", "src/app.py", "config/settings", "src0", "tests/example.txt").alias("path")).select("made.*", "path")


def train(findings: DataFrame) -> PipelineModel:
    """A random forest from labelled findings (finding, before, path, label)."""
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_features(findings))
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=7, labelCol="label").fit(rows)
    return PipelineModel([VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest])


def find_secrets(docs: DataFrame, model: PipelineModel, path: str | None = "source") -> DataFrame:
    """Every candidate with its ``score`` (0 to 1) and whether it counts as a ``secret``."""
    scored = model.transform(with_features(find_candidates(docs, path)))
    return scored.withColumn("score", vector_to_array("probability")[1]).select(
        "doc_id", "word", "before", "finding", "score", (F.col("score") >= LEAST_SCORE).alias("secret"))


def remove_secrets(docs: DataFrame, model: PipelineModel, mark: str = "[removed]") -> DataFrame:
    """``docs`` with every secret in a text replaced by ``mark``; all rows and columns stay.

    Secrets found in one row of a doc_id are removed from all its rows.  Rows
    without a doc_id go by their text.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.sha2(F.col("text").cast("string"), 256))
    found = find_secrets(docs.withColumn("doc_id", key), model).filter("secret").select(
        F.col("doc_id").alias("_key"), "finding").distinct()
    # A text's own secrets, longest first, so that none hides inside another.
    listed = found.groupBy("_key").agg(F.sort_array(
        F.collect_list(F.struct(F.length("finding").alias("size"), "finding")), asc=False).alias("_found"))
    cleaned = F.aggregate("_found", F.col("text"), lambda text, s: F.replace(text, s["finding"], F.lit(mark)))
    return (docs.withColumn("_key", key).join(listed, "_key", "left").withColumn("text", F.coalesce(cleaned, F.col("text")))
            .select(*docs.columns))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret candidate in the documents, with the forest's verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_secrets(docs, train(example_findings(spark)))
