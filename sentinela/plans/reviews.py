"""Online reviews: landing, the trusted review table, site-name audits and
matching, the opinion timeline, and the word-weight KPIs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sentinela import rules
from sentinela.functions import text
from sentinela.sources.sinks import published
from sentinela.sources.tables import read_table

LANDED_FIELDS = [
    "address", "city", "location", "neighborhood", "postalCode", "publishedAtDate", "reviewOrigin",
    "reviewsCount", "scrapedAt", "stars", "state", "street", "text", "title", "totalScore",
]
TRUSTED_NAMES = {
    "title": "Nome_Upa",
    "reviewsCount": "Contagem_Avaliacoes",
    "totalScore": "Pontuacao_Total",
    "city": "Cidade",
    "state": "Estado",
    "neighborhood": "Bairro",
    "street": "Rua",
    "postalCode": "CEP",
    "reviewOrigin": "Origem_Avaliacao",
    "scrapedAt": "Data_Coleta",
    "publishedAtDate": "Data_Publicacao_Avaliacao",
    "text": "Texto_Avaliacao",
    "stars": "Estrelas",
}
FOLDED = ["Nome_Upa", "Cidade", "Estado", "Bairro", "Rua", "Texto_Avaliacao"]


def review_landing(raw: DataFrame) -> DataFrame:
    """Keep the fifteen known fields; make text safe for one-line files."""
    return raw.select(
        *[
            F.translate(F.col(c), '\r\n"', "  ").alias(c) if c == "text" else F.col(c)
            for c in LANDED_FIELDS
        ]
    )


def _iso_seconds(c: F.Column) -> F.Column:
    head = F.substring(c, 1, 19)
    ok = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(ok, F.date_format(head.try_cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss"))


def canonical_site_name(folded: F.Column, aliases: dict[str, str] | None = None) -> F.Column:
    """Exact aliases first, then the literal rewrites in order, then trim."""
    name = folded
    if aliases:
        mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
        name = F.coalesce(F.try_element_at(mapping, folded), folded)
    for old, new in rules.REVIEW_NAME_REWRITES:
        name = F.replace(name, F.lit(old), F.lit(new))
    return F.trim(name)


def trusted_reviews(landed: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Thirteen typed columns with folded text and canonical site names."""
    out = landed.select(
        *[F.col(src).alias(dst) for src, dst in TRUSTED_NAMES.items()]
    ).withColumns(
        {
            "Contagem_Avaliacoes": F.col("Contagem_Avaliacoes").cast("int"),
            "Pontuacao_Total": F.col("Pontuacao_Total").cast("double"),
            "Estrelas": F.col("Estrelas").cast("int"),
            "Data_Coleta": _iso_seconds(F.col("Data_Coleta")),
            "Data_Publicacao_Avaliacao": _iso_seconds(F.col("Data_Publicacao_Avaliacao")),
            "Texto_Avaliacao": F.coalesce("Texto_Avaliacao", F.lit(rules.EMPTY_REVIEW_TEXT)),
        }
    )
    out = out.withColumns({c: text.unicode_fold(F.col(c)) for c in FOLDED})
    out = out.withColumn("Nome_Upa", canonical_site_name(F.col("Nome_Upa"), aliases))
    strings = [f.name for f in out.schema.fields if isinstance(f.dataType, StringType)]
    return out.withColumns({c: F.replace(F.col(c), F.lit(";"), F.lit("")) for c in strings}).select(
        *TRUSTED_NAMES.values()
    ).select(
        "Nome_Upa", "Contagem_Avaliacoes", "Pontuacao_Total", "Cidade", "Estado", "Bairro", "Rua", "CEP",
        "Origem_Avaliacao", "Data_Coleta", "Data_Publicacao_Avaliacao", "Texto_Avaliacao", "Estrelas",
    )


def with_semicolons(trusted: DataFrame) -> DataFrame:
    """Rows that hold a semicolon in any text column, which delimited text must not."""
    return trusted.where(F.concat_ws(" ", *(c for c, kind in trusted.dtypes if kind == "string")).contains(";"))


def review_site_names(raw: DataFrame) -> DataFrame:
    """Distinct (title, canonical name) pairs with review counts."""
    landed = review_landing(raw)
    folded = F.replace(canonical_site_name(text.unicode_fold(F.col("title"))), F.lit(";"), F.lit(""))
    return landed.groupBy("title", folded.alias("nome_canonico")).agg(F.count(F.lit(1)).alias("avaliacoes"))


def review_site_match(trusted: DataFrame, sites: DataFrame) -> DataFrame:
    """Smallest site id whose trimmed, folded, upper-cased name equals each
    canonical review name; null when none does."""
    names = trusted.select("Nome_Upa").distinct()
    s = sites.select(
        text.unicode_fold(F.trim(F.col("nome"))).alias("_n"), F.col("id_upa").cast("int").alias("_id")
    ).groupBy("_n").agg(F.min("_id").alias("id_upa"))
    return names.join(s, names["Nome_Upa"] == s["_n"], "left").select("Nome_Upa", "id_upa")


def opinion_timeline(trusted: DataFrame, posts: DataFrame | None = None) -> DataFrame:
    """Reviews and social-media posts on one publication-time axis.

    Review columns are prefixed ``google_`` and post columns ``twitter_``,
    then snake-cased; the two sources are stacked by name on the shared
    ``data_publicacao`` timestamp, so rows at the same instant never multiply.
    """
    def prep(df: DataFrame, source: str, key: str) -> DataFrame:
        renamed = df.toDF(*[text.snake_header(f"{source}_{c}") for c in df.columns])
        ts = F.col(text.snake_header(f"{source}_{key}")).try_cast("timestamp_ntz")
        return renamed.withColumn("data_publicacao", ts).withColumn("fonte", F.lit(source.lower()))

    out = prep(trusted, "GOOGLE", "Data_Publicacao_Avaliacao")
    if posts is not None:
        out = out.unionByName(prep(posts, "TWITTER", "dataPublicacao"), allowMissingColumns=True)
    first = ["data_publicacao", "fonte"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def opinion_weekly_balance(raw: DataFrame, posts: DataFrame) -> DataFrame:
    """Opinions per week and source, and the balance of positive and negative ones in percent.

    A review counts once, as last collected, and so do equal posts.  Opinions
    without a known sentiment count, but not in the balance.
    """
    newest = raw.groupBy("reviewId").agg(F.max_by(F.struct("stars", "publishedAtDate"), "scrapedAt").alias("r"))
    stars = F.col("r.stars")
    reviews = newest.select(
        F.lit("avaliacoes").alias("fonte"), F.col("r.publishedAtDate").alias("quando"),
        F.when(stars.between(4, 5), "positivo").when(stars.between(1, 2), "negativo").when(stars == 3, "neutro").alias("tipo"),
    )
    label = F.regexp_extract(F.lower(text.strip_white(F.col("sentimento"))), "^sentimento_(positivo|negativo|neutro)$", 1)
    social = posts.distinct().select(F.lit("postagens").alias("fonte"), F.col("dataPublicacao").alias("quando"), label.alias("tipo"))
    head = F.substring("quando", 1, 10)
    day = F.when(head.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), head.try_cast("date"))
    dated = reviews.unionByName(social).withColumn("dia", day).where(F.col("dia").isNotNull())
    counts = dated.groupBy(F.date_sub("dia", F.weekday("dia")).alias("semana"), "fonte").agg(
        F.count(F.lit(1)).alias("opinioes"),
        *(F.count_if(F.col("tipo") == kind).alias(name) for kind, name in
          (("positivo", "positivas"), ("negativo", "negativas"), ("neutro", "neutras"))),
    )
    known = F.col("positivas") + F.col("negativas") + F.col("neutras")
    return counts.withColumn("saldo", (F.col("positivas") - F.col("negativas")) * 100 / F.nullif(known, F.lit(0)))


def review_tokens(raw: DataFrame) -> DataFrame:
    """Words of each review text with their sentiment and a sort key.

    ``seq`` orders tokens by publication time, review id, collection time
    and position in the text; it is a struct, so no global numbering pass is
    needed.
    """
    stars = F.col("stars")
    tipo = F.when(stars.between(4, 5), "positivo").when(stars.between(1, 2), "negativo").when(
        stars == 3, "neutro"
    )
    rows = raw.where(F.col("text").isNotNull()).select(
        "publishedAtDate", "reviewId", "scrapedAt", tipo.alias("tipo"),
        F.posexplode(F.split(F.col("text"), r"\s+")).alias("pos", "word"),
    )
    return rows.select(
        "word", "tipo", F.struct("publishedAtDate", "reviewId", "scrapedAt", "pos").alias("seq")
    )


def word_weights(tokens: DataFrame) -> DataFrame:
    """Frequency per trimmed, lower-cased word, coloured by its last sentiment."""
    palavra = F.lower(F.trim(F.col("word")))
    kept = tokens.select(palavra.alias("palavra"), "tipo", "seq").where(
        (F.col("palavra") != "") & (F.col("palavra") != "vazia")
    )
    colours = F.create_map(*[F.lit(x) for kv in rules.SENTIMENT_COLOURS.items() for x in kv])
    per_word = kept.groupBy("palavra").agg(
        F.count(F.lit(1)).alias("frequencia"), F.max_by("tipo", "seq").alias("_last")
    )
    return per_word.select(
        "palavra", "frequencia",
        F.coalesce(F.try_element_at(colours, F.col("_last")), F.lit(rules.SENTIMENT_OTHER_COLOUR)).alias("cor"),
    )


def top_sentiment_words(tokens: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent words as split, with their first sentiment."""
    kept = tokens.where((F.col("word") != "") & F.col("tipo").isNotNull())
    per_word = kept.groupBy(F.col("word").alias("palavra")).agg(
        F.count(F.lit(1)).alias("ocorrencias"),
        F.min("seq").alias("_first"),
        F.min_by("tipo", "seq").alias("sentimento"),
    )
    order = [F.col("ocorrencias").desc(), F.col("_first").asc()]
    top = per_word.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicao"),
        "palavra", "ocorrencias", "sentimento",
    )


# ---------------------------------------------------------------------------
# Jobs


def _trusted(spark, root):
    return trusted_reviews(review_landing(read_table(spark, root, "reviews")))


def review_landing_job(spark: SparkSession, root: str) -> DataFrame:
    return review_landing(read_table(spark, root, "reviews"))


def trusted_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    dialect = {"sep": ";", "header": True, "nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    written = published(_trusted(spark, root), "trusted_reviews", "csv", **dialect)
    if not with_semicolons(written).isEmpty():
        raise ValueError("the trusted reviews still hold semicolons")
    return written


def review_site_names_job(spark: SparkSession, root: str) -> DataFrame:
    return review_site_names(read_table(spark, root, "reviews"))


def review_site_match_job(spark: SparkSession, root: str) -> DataFrame:
    return review_site_match(_trusted(spark, root), read_table(spark, root, "sites"))


def opinion_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return opinion_timeline(_trusted(spark, root), read_table(spark, root, "social_posts"))


def opinion_weekly_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return opinion_weekly_balance(read_table(spark, root, "reviews"), read_table(spark, root, "social_posts"))


def word_weights_job(spark: SparkSession, root: str) -> DataFrame:
    return word_weights(review_tokens(read_table(spark, root, "reviews")))


def top_sentiment_words_job(spark: SparkSession, root: str) -> DataFrame:
    return top_sentiment_words(review_tokens(read_table(spark, root, "reviews")))
