"""Language-model enrichment: prompts, the batched model call, reply parsing and fallbacks.

The model is a caller-supplied client ``client(system, prompt, schema) -> text``
that may raise. Calls run inside tasks over a bounded number of partitions, in
rounds whose results are written before the next begins, so neither a second
action nor a restart repeats a finished round. Replies are parsed with Spark's JSON and VARIANT
functions, so the parsing stays in the JVM.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewise.functions.json_schema import follows_schema, typed_value
from tapewise.functions.json_text import is_json_object
from tapewise.sources.calls import CALLS_PER_ROUND, MAX_CONCURRENT, call_in_rounds

RATINGS = ("Strong Buy", "Buy", "Neutral", "Sell", "Strong Sell")
ITEM_STATUSES = ("GOOD", "RISK", "NEUTRAL")
DEFAULT_RATING = "Neutral"
# The seven briefing categories, in the order a full briefing lists them.
BRIEFING_LABELS = ("Suitability Verdict", "Tape Speed Assessment", "Structural Extension",
                   "Opening Range Direction", "Day Trade Compliance", "Swing Trade Compliance",
                   "Long Hold Viability")
QUOTA_MARKERS = ("429", "RESOURCE_EXHAUSTED")
ENVELOPE_TEXT_PATH = "$.candidates[0].content.parts[0].text"

ITEM = T.StructType([T.StructField("label", T.StringType()), T.StructField("description", T.StringType()),
                     T.StructField("status", T.StringType())])
ITEMS = T.ArrayType(ITEM)

# Reply schemas sent to the model with each call.
BRIEFING_SCHEMA = {
    "type": "OBJECT",
    "properties": {
        "technical_rating": {"type": "STRING", "enum": list(RATINGS)},
        "briefing_items": {"type": "ARRAY", "items": {
            "type": "OBJECT",
            "properties": {"label": {"type": "STRING"}, "description": {"type": "STRING"},
                           "status": {"type": "STRING", "enum": list(ITEM_STATUSES)}},
            "required": ["label", "description", "status"]}},
    },
    "required": ["technical_rating", "briefing_items"],
}
OUTLOOK_SCHEMA = {
    "type": "OBJECT",
    "properties": {"outlook_text": {"type": "STRING"},
                   "technical_rating": {"type": "STRING", "enum": list(RATINGS)}},
    "required": ["outlook_text", "technical_rating"],
}


# ---- JSON helpers ---------------------------------------------------------------------------

def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _is_string(variant: Column, path: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_variant_get(variant, path, "variant")) == F.lit("STRING"),
                      F.lit(False))


def _non_empty_string(variant: Column, path: str) -> Column:
    text = F.try_variant_get(variant, path, "string")
    return F.when(_is_string(variant, path) & (text != F.lit("")), text)


def has_quota_error(error: Column | str = "error") -> Column:
    e = _c(error)
    cond = F.lit(False)
    for marker in QUOTA_MARKERS:
        cond = cond | e.contains(marker)
    return F.coalesce(cond, F.lit(False))


# ---- replies --------------------------------------------------------------------------------

def unwrap_text(reply: Column | str = "reply") -> tuple[Column, Column]:
    """(enveloped, text): the envelope's first text part, or the reply itself when plain."""
    r = _c(reply)
    enveloped = is_json_object(r) & F.coalesce(F.array_contains(F.json_object_keys(r), "candidates"), F.lit(False))
    v = F.try_parse_json(r)
    inner = F.when(_is_string(v, ENVELOPE_TEXT_PATH), F.try_variant_get(v, ENVELOPE_TEXT_PATH, "string"))
    return enveloped, F.when(enveloped, inner).otherwise(r)


def unwrap_replies(replies: DataFrame) -> DataFrame:
    enveloped, text = unwrap_text("reply")
    return replies.select("reply_id", "symbol", "profile", enveloped.alias("enveloped"), text.alias("text"))


def briefing_columns(text: Column | str) -> dict[str, Column]:
    """parsed, conforms, technical_rating and briefing_items of a briefing reply text.

    ``conforms`` follows the schema that was sent with the request.
    """
    t = _c(text)
    parsed, v = is_json_object(t), F.try_parse_json(t)
    items = typed_value(F.try_variant_get(v, "$.briefing_items", "variant"), BRIEFING_SCHEMA["properties"]["briefing_items"])
    return {
        "parsed": parsed,
        "conforms": parsed & follows_schema(v, BRIEFING_SCHEMA),
        "technical_rating": F.when(parsed, F.coalesce(_non_empty_string(v, "$.technical_rating"), F.lit(DEFAULT_RATING))),
        "briefing_items": F.when(parsed, F.coalesce(items, F.array().cast(ITEMS))),
    }


def parse_briefings(unwrapped: DataFrame) -> DataFrame:
    """Briefing replies (full and mobile) parsed into rating and items, with conformance."""
    cols = briefing_columns("text")
    return (unwrapped.filter(F.col("profile").isin("full", "mobile"))
            .select("reply_id", "symbol", "profile", *[c.alias(n) for n, c in cols.items()]))


def outlook_columns(reply: Column | str) -> dict[str, Column]:
    r = _c(reply)
    parsed = is_json_object(r)
    v = F.try_parse_json(r)
    return {
        "parsed": parsed,
        "outlook": F.when(parsed, _non_empty_string(v, "$.outlook_text")).otherwise(F.lit(None)),
        "technical_rating": F.when(parsed, _non_empty_string(v, "$.technical_rating")),
    }


def parse_outlooks(replies: DataFrame) -> DataFrame:
    """Outlook replies (basic) parsed leniently: '' and 'Neutral' stand in for anything missing."""
    cols = outlook_columns("reply")
    return (replies.filter(F.col("profile") == "basic")
            .select("reply_id", "symbol", cols["parsed"].alias("parsed"),
                    F.coalesce(cols["outlook"], F.lit("")).alias("outlook"),
                    F.coalesce(cols["technical_rating"], F.lit(DEFAULT_RATING)).alias("technical_rating")))


def stated_rating(reply: Column | str = "reply", error: Column | str = "error") -> Column:
    """The rating that a reply itself states, as written; null if the call failed or the reply has none."""
    text = unwrap_text(reply)[1]
    return F.when(_c(error).isNull() & is_json_object(text), _non_empty_string(F.try_parse_json(text), "$.technical_rating"))


def outlook_conforms(reply: Column | str) -> Column:
    """A JSON object that follows the schema sent with the request, with some text as its outlook."""
    cols = outlook_columns(reply)
    return cols["parsed"] & follows_schema(F.try_parse_json(_c(reply)), OUTLOOK_SCHEMA) & cols["outlook"].isNotNull()


def latest_replies(replies: DataFrame, profiles=None) -> DataFrame:
    """The latest reply per (symbol, profile): latest requested_at, ties to the larger reply_id."""
    if profiles is not None:
        replies = replies.filter(F.col("profile").isin(*profiles))
    cols = [c for c in replies.columns if c not in ("symbol", "profile")]
    latest = replies.groupBy("symbol", "profile").agg(
        F.max_by(F.struct(*cols), F.struct("requested_at", "reply_id")).alias("_r"))
    return latest.select("symbol", "profile", *[F.col(f"_r.{c}").alias(c) for c in cols])


# ---- fallbacks ------------------------------------------------------------------------------

def number_text(col: Column | str) -> Column:
    """A number as text with one to four decimals and no exponent (112.0, 0.0005); "unknown" for null."""
    return F.coalesce(F.call_function("format_number", _c(col), F.lit("0.0###")), F.lit("unknown"))


def _item(label: str, description: Column | str, status: str) -> Column:
    desc = F.lit(description) if isinstance(description, str) else description
    return F.struct(F.lit(label).alias("label"), desc.alias("description"), F.lit(status).alias("status"))


QUOTA_STATUSES = ("GOOD", "GOOD", "NEUTRAL", "GOOD", "GOOD", "RISK", "RISK")
ERROR_STATUSES = ("RISK", "NEUTRAL", "NEUTRAL")


def quota_briefing(rvol: Column, vwap_dev: Column, orb: Column) -> Column:
    """The fixed briefing for an exhausted model quota (rating 'Buy'); items 1 to 3 quote the snapshot."""
    quoted = {1: F.concat(F.lit("rvol: "), number_text(rvol)), 2: F.concat(F.lit("vwap_dev: "), number_text(vwap_dev)),
              3: F.concat(F.lit("orb_status: "), F.coalesce(orb, F.lit("unknown")))}
    return F.array(*[_item(label, quoted.get(i, "Preset entry; the model was not asked."), status)
                     for i, (label, status) in enumerate(zip(BRIEFING_LABELS, QUOTA_STATUSES))])


def error_briefing() -> Column:
    """The fixed briefing for a missing or unusable reply (rating 'Neutral')."""
    return F.array(*[_item(label, "Preset entry; the model gave no usable reply.", status)
                     for label, status in zip(BRIEFING_LABELS, ERROR_STATUSES)])


def briefing_or_fallback(mobile: Column) -> tuple[Column, Column, Column]:
    """(rating, items, source) of rows with reply, error and a snapshot's rvol, vwap_dev and orb_status.

    The model's briefing stands if the call succeeded and gave a JSON object (for ``mobile`` taken out of its
    envelope). Otherwise mobile gets the error briefing, an exhausted quota the quota briefing, and the rest fails.
    """
    parsed = briefing_columns(F.when(mobile, unwrap_text("reply")[1]).otherwise(F.col("reply")))
    source = (F.when(F.col("error").isNull() & parsed["parsed"], F.lit("model")).when(mobile, F.lit("error_fallback"))
              .when(has_quota_error(), F.lit("quota_fallback")).otherwise(F.lit("failed")))
    quota = quota_briefing(F.col("rvol"), F.col("vwap_dev"), F.col("orb_status"))
    rating = (F.when(source == "model", parsed["technical_rating"]).when(source == "quota_fallback", F.lit("Buy"))
              .when(source == "error_fallback", F.lit(DEFAULT_RATING)))
    items = (F.when(source == "model", parsed["briefing_items"]).when(source == "quota_fallback", quota)
             .when(source == "error_fallback", error_briefing()))
    return rating.alias("technical_rating"), items.alias("briefing_items"), source.alias("briefing_source")


def tone_of_status(status: Column | str) -> Column:
    s = _c(status)
    return (F.when(s == "GOOD", F.lit("positive")).when(s == "RISK", F.lit("negative"))
            .otherwise(F.lit("neutral")))


def explode_briefings(parsed: DataFrame) -> DataFrame:
    """One row per briefing item, in order, with a tone from its status."""
    return (parsed.filter(F.size("briefing_items") > 0)
            .select("reply_id", "symbol", F.posexplode("briefing_items").alias("pos", "item"))
            .select("reply_id", "symbol", F.col("pos").cast("int").alias("pos"), "item.label", "item.description",
                    "item.status", tone_of_status("item.status").alias("tone")))


def rating_tone(rating: Column | str) -> Column:
    r = F.upper(_c(rating))
    return (F.when(r.isNull() | (r == ""), F.lit("unknown")).when(r.contains("BUY"), F.lit("positive"))
            .when(r.contains("SELL"), F.lit("negative")).otherwise(F.lit("neutral")))


def deviation_tone(dev: Column | str) -> Column:
    d = _c(dev)
    return F.when(d.isNull(), F.lit("unknown")).when(d >= 0, F.lit("positive")).otherwise(F.lit("negative"))


# ---- prompts and the model call ---------------------------------------------------------------

SYSTEM_PROMPTS = {
    "full": "Fill in the requested JSON. Base every statement on the table in the message and name the figure behind it.",
    "mobile": "Fill in the requested JSON. Keep each description under fifteen words.",
    "basic": None,
}
# Snapshot columns that each profile's prompt shows.
PROMPT_FIGURES = {
    "full": ("latest_price", "rvol", "atr", "vwap_dev", "ema_dev", "orb_status"),
    "mobile": ("latest_price",),
    "basic": ("latest_price", "rvol"),
}
PROMPT_TASKS = {
    "full": ("Fill briefing_items with these labels, in this order:\n" + "\n".join(BRIEFING_LABELS)
             + "\nThe status of each is one of " + ", ".join(ITEM_STATUSES) + "."),
    "mobile": "Fill technical_rating and up to three briefing_items.",
    "basic": "Fill outlook_text with a verdict (day-trade, swing or long-hold) and the reason for it, then technical_rating.",
}


def _prompt_of(profile: str) -> Column:
    """A snapshot row's prompt: a table of the profile's figures, then the task. A null figure reads "unknown"."""
    if profile not in PROMPT_TASKS:
        raise ValueError(f"unknown profile {profile!r}")
    texts = {"orb_status": F.coalesce("orb_status", F.lit("unknown"))} if profile == "full" else {}
    rows = [F.concat(F.lit(f"{name} | "), texts.get(name, number_text(name))) for name in PROMPT_FIGURES[profile]]
    prompt = F.concat_ws("\n", F.concat(F.lit("symbol | "), F.col("symbol")), *rows, F.lit(""), F.lit(PROMPT_TASKS[profile]))
    return F.struct(F.lit(profile).alias("profile"), F.lit(SYSTEM_PROMPTS[profile]).cast("string").alias("system"), prompt.alias("prompt"))


def build_prompts(snapshot: DataFrame, *profiles: str) -> DataFrame:
    """One prompt per symbol and profile (``full`` if none is named)."""
    asked = F.explode(F.array(*map(_prompt_of, profiles or ("full",))))
    return snapshot.select("symbol", asked.alias("_p")).select("symbol", "_p.*")


REPLIES_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("profile", T.StringType()),
                               T.StructField("reply", T.StringType()), T.StructField("error", T.StringType())])


def _caller(client):
    def call(batches):
        for pdf in batches:
            replies, errors = [], []
            for system, prompt, profile in zip(pdf["system"], pdf["prompt"], pdf["profile"]):
                try:
                    text = client(None if pd.isna(system) else system, prompt, reply_schema(profile))
                    if text is None:
                        replies.append(None)
                        errors.append("empty reply")
                    else:
                        replies.append(str(text))
                        errors.append(None)
                except Exception as exc:
                    replies.append(None)
                    errors.append(str(exc) or type(exc).__name__)
            yield pd.DataFrame({"symbol": pdf["symbol"], "profile": pdf["profile"],
                                "reply": replies, "error": errors})
    return call


def reply_schema(profile: str) -> dict:
    """The schema that a profile's replies follow."""
    return OUTLOOK_SCHEMA if profile == "basic" else BRIEFING_SCHEMA


def llm_enrich(prompts: DataFrame, client, folder: str, per_round: int = CALLS_PER_ROUND, max_concurrent: int = MAX_CONCURRENT) -> DataFrame:
    """Call ``client`` once per prompt row; returns (symbol, profile, reply, error, round).

    Each call gets the reply schema of its profile. A failure is a finished call and isn't tried again. Finished
    calls are recorded in ``folder`` round by round, and a run that starts again there makes only the others (see
    ``call_in_rounds``). Credentials live in the client object, never in a column.
    """
    return call_in_rounds(prompts.select("symbol", "profile", "system", "prompt"), ("symbol", "profile"), _caller(client), REPLIES_SCHEMA,
                          folder, per_round, max_concurrent)
