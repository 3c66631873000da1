"""Secrets in texts, with the weak ones that only their surroundings give away.

Three patterns find what is a credential by its own look.  A short password, a user
name or a host is none by itself.  They are reported where complementary parts occur
together: a secret with an identifier, an identifier with a secret, an endpoint with
both.  Together means in one paragraph and at most ``REACH`` characters apart.

Every part is dealt to the stretch of ``REACH`` characters that it starts in, and each
weak part looks for partners in its own stretch and the two beside it.  So neither a
long text nor a corpus of copies gathers many parts in one place.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.arrays import match_spans, once, running_totals
from starweave.session import materialize

# Looking at the first letter alone rules out most places at once.
ASSIGNED = r"""(?i)(?=[apst])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6
# Runs that are too short never match a part of a longer one, so their length can stand in the pattern.
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_KEY = "[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex")

REACH = 200
# Names that a value follows after a colon or an equals sign, by what the value is.
NAMES = {
    "identifier": "user_?name|user_?id|user|login|account|client_?id|access_?key_?id|key_?id",
    "secret": "secret_?key|access_?key|private_?key|pass_?phrase|password|passwd|pass|pwd|secret|token|api_?key|"
              "credentials?",
    "endpoint": "host_?name|host|server|endpoint|url",
}
SCHEMES = "https?|ftps?|sftp|ssh|s3|jdbc|postgres|postgresql|mysql|mongodb|redis|amqp"
PARAGRAPH_END = r"\n[ \t\r]*\n"
NAMED = r"""(?i:{names})["']?[ \t]*[:=][ \t]*["']?[^\s"',;]+"""
LOCATION = rf"(?i:{SCHEMES})(?::[a-z]+)?://[^\s\"'<>]+"
# A token as long as the secret half of an access key.
BARE_SECRET = r"(?<![0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"
# Most words are passed over for want of a colon or an equals sign.
PART = (f"{PARAGRAPH_END}|(?<![A-Za-z])(?:" r"(?=\w{2,20}+[\"']?[ \t]*[:=])"
        f"(?:{LOCATION}|{NAMED.format(names='|'.join(NAMES.values()))})|{ACCESS_KEY}|{BARE_SECRET})")

SPAN = "array<struct<start:bigint,kind:string,end:bigint>>"


def credential_spans(text: Column) -> Column:
    """(start, kind, end) of what the three patterns find, by start, then kind as in ``KINDS``."""
    def assigned(match: Column) -> Column:
        return F.length(F.regexp_extract(match["text"], ASSIGNED, 2)) >= ASSIGNED_LENGTH
    def ranked(spans: Column, rank: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                     s["end"].alias("end")))

    found = [F.filter(match_spans(text, ASSIGNED), assigned), match_spans(text, ACCESS_KEY), match_spans(text, HEX_KEY)]
    ordered = F.array_sort(F.concat(*[ranked(spans, rank) for rank, spans in enumerate(found)]))
    names = F.array(*map(F.lit, KINDS))
    return F.transform(ordered, lambda s: F.struct(
        s["start"].alias("start"), F.get(names, s["rank"]).alias("kind"), s["end"].alias("end")))


def _role(part: Column) -> Column:
    named = {role: part.rlike(f"^{NAMED.format(names=names)}") for role, names in NAMES.items()}
    return (F.when(part.rlike(f"^({ACCESS_KEY})") | named["identifier"], "identifier")
             .when(part.rlike(f"^({LOCATION})") | named["endpoint"], "endpoint")
             .otherwise("secret"))


def _is_credential(part: Column) -> Column:
    return (part.rlike(f"{ACCESS_KEY}|{HEX_KEY}")
            | (F.length(F.regexp_extract(part, ASSIGNED, 2)) >= ASSIGNED_LENGTH))


def credential_parts(text: Column) -> Column:
    """(start, end, text, paragraph) of all parts, weak ones and others."""
    def in_paragraphs(found: Column) -> Column:
        ends = F.transform(found, lambda p: p["text"].startswith("\n").cast("int"))
        return once(running_totals(ends), lambda paragraphs: F.filter(F.transform(found, lambda p, i: F.struct(
            p["start"].alias("start"), p["end"].alias("end"), p["text"].alias("text"),
            F.get(paragraphs, i).alias("paragraph"))), lambda p: ~p["text"].startswith("\n")))
    return once(match_spans(text, PART), lambda found: F.when(
        F.exists(found, lambda p: ~p["text"].startswith("\n")), in_paragraphs(found)))


def linked_parts(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """(number, spans): the weak parts of each text that have their complements nearby.

    ``parts`` holds (number, paragraph, start, end, role, weak).
    """
    stretch = F.floor(F.col("start") / reach)
    partners = parts.select("number", "paragraph", stretch.alias("stretch"), F.col("start").alias("partner_start"),
                            F.col("role").alias("partner_role"))
    weak = parts.where("weak").withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    near = weak.join(partners, ["number", "paragraph", "stretch"]).where(
        (F.abs(F.col("start") - F.col("partner_start")) <= reach) & (F.col("role") != F.col("partner_role")))
    has = lambda role: F.bool_or(F.col("partner_role") == role)
    linked = near.groupBy("number", "start", "end", "role").agg(
        has("identifier").alias("with_identifier"), has("secret").alias("with_secret")).where(
        (F.col("with_identifier") | (F.col("role") == "identifier")) & (F.col("with_secret") | (F.col("role") == "secret")))
    span = F.struct("start", F.concat(F.lit("linked_"), "role").alias("kind"), "end")
    return linked.groupBy("number").agg(F.array_sort(F.collect_list(span)).cast(SPAN).alias("linked"))


def find_credentials(docs: DataFrame, text_col: str = "text", reach: int = REACH) -> DataFrame:
    """Every row of ``docs`` without its text, plus two arrays of (start, kind, end).

    ``credentials`` holds what looks like a credential by itself, by start, then kind
    as in ``KINDS``.  ``linked`` holds the weak parts that stand with complementary
    ones, by start: ``linked_identifier``, ``linked_secret`` and ``linked_endpoint``.
    Places count characters from zero.

    Null and empty texts have empty arrays.  Repeated rows stay and are searched each,
    and input columns of the two names are replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "credentials", "linked")]
    found = materialize(docs.select(
        F.monotonically_increasing_id().alias("number"), (F.struct(*rest) if rest else F.lit(0)).alias("rest"),
        credential_spans(text).alias("credentials"), credential_parts(text).alias("parts")), "credentials")
    # A single part has no complement.
    parts = found.where(F.size("parts") > 1).select("number", F.inline("parts"))
    linked = linked_parts(parts.withColumn("role", _role(F.col("text"))).withColumn("weak", ~_is_credential(F.col("text"))),
                          reach)
    none = F.array().cast(SPAN)
    return found.join(linked, "number", "left").select(
        *(["rest.*"] if rest else []), "credentials", F.coalesce("linked", none).alias("linked"))
