"""Mixing a corpus to target weights by iterative proportional fitting.

Documents are counted in cells, one for each source, language and topic that
occur together.  The cells' token weights are scaled to the target of each
source, then of each language, then of each topic, and so on until all three
hold at once.  A cell never gives more tokens than it has; the others make up
for it.  What is left of a cell's tokens is the probability with which its
documents are drawn.  Only built-in functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.exact_copies import WHITE_SPACE
from tidings.sources import storage

# Part of all tokens that a mix keeps.
KEPT_TOKENS = 0.7

# Where no target is given, a value's share of the tokens is its natural share to this power, rescaled.
FLATTENING = 0.7

# Fitting ends when a round moves less than this part of all tokens.
TOLERANCE = 0.002
MOST_ROUNDS = 50

# Beginnings of words that tell a topic, by language.  Words of licence notices and of credentials are left
# out, as they stand in texts of every topic.
TOPIC_TERMS = {
    "law": {
        "en": ["court", "judge", "lawsuit", "lawyer", "plaintiff", "defendant", "verdict", "contract", "statute", "appeal"],
        "de": ["gericht", "richter", "klage", "kläger", "anwalt", "urteil", "vertrag", "gesetz", "berufung", "angeklagt"],
        "fr": ["tribuna", "juge", "avocat", "plaignant", "accusé", "verdict", "contrat", "procès", "jurispruden", "loi"],
        "es": ["tribunal", "juez", "juec", "abogad", "demandante", "acusad", "sentencia", "contrato", "juicio", "ley"],
        "it": ["tribunale", "giudic", "avvocat", "querelante", "imputat", "sentenz", "contratt", "processo", "legge"],
        "pt": ["tribunal", "juiz", "advogad", "réu", "sentença", "contrato", "julgamento", "lei"],
        "zh": ["法院", "法官", "律师", "原告", "被告", "判决", "合同", "诉讼"],
        "ja": ["裁判", "弁護士", "原告", "被告", "判決", "契約", "訴訟", "法律"],
    },
    "technology": {
        "en": ["software", "computer", "server", "algorithm", "programm", "database", "internet", "processor", "smartphone", "browser"],
        "de": ["software", "computer", "rechner", "server", "algorithm", "programmier", "datenbank", "internet", "prozessor"],
        "fr": ["logiciel", "ordinateur", "serveur", "algorithme", "programmation", "informatique", "internet", "processeur", "navigateur"],
        "es": ["software", "ordenador", "computador", "servidor", "algoritmo", "programación", "informátic", "internet", "procesador"],
        "it": ["software", "computer", "server", "algoritm", "programmazione", "informatic", "internet", "processore"],
        "pt": ["software", "computador", "servidor", "algoritmo", "programação", "informátic", "internet", "processador"],
        "zh": ["软件", "电脑", "计算机", "服务器", "算法", "编程", "数据库", "互联网"],
        "ja": ["ソフトウェア", "コンピュータ", "サーバー", "アルゴリズム", "プログラム", "データベース", "インターネット"],
    },
    "commerce": {
        "en": ["price", "shop", "discount", "customer", "purchase", "delivery", "retail", "refund", "invoice", "checkout"],
        "de": ["preis", "laden", "rabatt", "kunde", "kauf", "lieferung", "händler", "rechnung", "angebot", "bestellung"],
        "fr": ["prix", "magasin", "remise", "client", "achat", "livraison", "boutique", "facture", "commande", "promotion"],
        "es": ["precio", "tienda", "descuento", "cliente", "compra", "entrega", "factura", "pedido", "oferta", "reembolso"],
        "it": ["prezz", "negozi", "sconto", "client", "acquist", "consegna", "fattura", "ordine", "offerta", "rimborso"],
        "pt": ["preço", "loja", "desconto", "cliente", "compra", "entrega", "fatura", "pedido", "oferta", "reembolso"],
        "zh": ["价格", "商店", "折扣", "顾客", "购买", "送货", "发票", "订单"],
        "ja": ["価格", "店舗", "割引", "顧客", "購入", "配送", "請求書", "注文"],
    },
    "health": {
        "en": ["patient", "doctor", "disease", "hospital", "treatment", "symptom", "medicine", "vaccine", "surgery", "diagnos"],
        "de": ["patient", "arzt", "ärzt", "krankheit", "krankenhaus", "behandlung", "symptom", "medizin", "impfung", "diagnose"],
        "fr": ["patient", "médecin", "maladie", "hôpita", "traitement", "symptôme", "médicament", "vaccin", "chirurgie", "diagnostic"],
        "es": ["paciente", "médico", "enfermedad", "hospital", "tratamiento", "síntoma", "medicamento", "vacuna", "cirugía", "diagnóstico"],
        "it": ["pazient", "medic", "malatti", "ospedal", "trattament", "sintom", "farmac", "vaccin", "chirurgia", "diagnosi"],
        "pt": ["paciente", "médico", "doença", "hospita", "tratamento", "sintoma", "medicamento", "vacina", "cirurgia", "diagnóstico"],
        "zh": ["患者", "医生", "疾病", "医院", "治疗", "症状", "药物", "疫苗"],
        "ja": ["患者", "医師", "病気", "病院", "治療", "症状", "医薬品", "ワクチン"],
    },
    "politics": {
        "en": ["government", "parliament", "election", "minister", "president", "senator", "voter", "coalition", "campaign", "opposition"],
        "de": ["regierung", "parlament", "wahl", "minister", "präsident", "bundestag", "wähler", "koalition", "partei", "opposition"],
        "fr": ["gouvernement", "parlement", "élection", "ministre", "président", "sénat", "électeur", "coalition", "député", "opposition"],
        "es": ["gobierno", "parlamento", "eleccion", "elección", "ministr", "president", "senado", "votante", "coalición", "diputad"],
        "it": ["governo", "parlamento", "elezion", "ministr", "president", "senato", "elettor", "coalizione", "deputat"],
        "pt": ["governo", "parlamento", "eleiç", "ministr", "president", "senado", "eleitor", "coligação", "deputad"],
        "zh": ["政府", "议会", "选举", "部长", "总统", "选民", "政党", "反对党"],
        "ja": ["政府", "議会", "選挙", "大臣", "大統領", "有権者", "政党", "野党"],
    },
}
OTHER_TOPIC = "general"

# A topic needs so many different terms, each in another sentence, and a sentence with a term in each so many characters.
LEAST_TERMS = 3
CHARACTERS_PER_TERM = 1_000

_SENTENCE_ENDS = r".!?。！？\r\n"
_FIRST_IDEOGRAPH = "\u3040"  # kana and ideographs are written without spaces, so their terms stand anywhere

_IDEOGRAPHS = r"\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"  # and kana
_UNSPACED_LETTERS = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"


def token_count(text: Column) -> Column:
    """Tokens of a text, estimated as its words; at least 1, so that every document has weight.

    Scripts without spaces count by their letters: each ideograph or kana is a
    token, and so are up to four letters of Thai, Lao, Burmese or Khmer.
    """
    pattern = f"[^{WHITE_SPACE}{_IDEOGRAPHS}{_UNSPACED_LETTERS}]+|[{_IDEOGRAPHS}]|[{_UNSPACED_LETTERS}]{{1,4}}"
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)), F.lit(1)).cast("long")


def _any_of(terms: list[str]) -> str:
    """A pattern for any of the terms, as a tree of their letters, so that most other words end at the first or second."""
    below = {first: [term[1:] for term in same] for first, same in groupby(sorted(terms), key=lambda term: term[:1])}
    whole = below.pop("", None)
    pattern = "(?:" + "|".join(re.escape(first) + _any_of(rest) for first, rest in below.items()) + ")" if below else ""
    return pattern + "?" if whole and pattern else pattern


def _only(found: Column, terms: list[str]) -> Column:
    """The items of an array that are among `terms`."""
    return F.filter(found, lambda term: term.isin(terms))


def topic_of(text: Column, topic_terms: Mapping[str, Mapping[str, list[str]]] = TOPIC_TERMS) -> Column:
    """The topic whose terms are in the most sentences of the text.

    Terms are lower-case beginnings of words, with up to three more letters.  A
    sentence or line counts once, for its first term, so no single notice,
    credential or repeated line decides.  Texts without enough terms are of
    OTHER_TOPIC; ties go to the topic listed first.
    """
    listed = {topic: sorted({t for terms in by_language.values() for t in terms}) for topic, by_language in topic_terms.items()}
    terms = sorted({t for own in listed.values() for t in own})
    if not terms:
        return F.lit(OTHER_TOPIC)
    spaced, unspaced = [t for t in terms if t < _FIRST_IDEOGRAPH], [t for t in terms if t >= _FIRST_IDEOGRAPH]
    kinds = [rf"(?<!\p{{L}}){_any_of(spaced)}(?=\p{{L}}{{0,3}}(?!\p{{L}}))"] if spaced else []
    kinds += [f"(?=[{_FIRST_IDEOGRAPH}-\uffff]){_any_of(unspaced)}"] if unspaced else []
    pattern = f"({'|'.join(kinds)})[^{_SENTENCE_ENDS}]*+"
    content = F.coalesce(text, F.lit(""))

    def most_frequent(found: Column) -> Column:
        counts = []
        for place, (topic, own) in enumerate(listed.items()):
            hits = _only(found, own)
            enough = F.size(F.array_distinct(hits)) >= LEAST_TERMS
            counts.append(F.struct(F.when(enough, F.size(hits)).otherwise(0).alias("hits"), F.lit(-place).alias("order"), F.lit(topic).alias("topic")))
        best = F.array_max(F.array(*counts))
        few = (best["hits"] == 0) | (best["hits"] * CHARACTERS_PER_TERM < F.length(content))
        return F.when(few, OTHER_TOPIC).otherwise(best["topic"])

    found = F.regexp_extract_all(F.lower(content), F.lit(pattern), F.lit(1))
    return F.transform(F.array(found), most_frequent)[0]  # an array of one, so that the text is searched once


def _targets(cells: DataFrame, name: str, given: Mapping[str, float] | None, tokens: float) -> DataFrame:
    """(value, target): the tokens that each value of one column should keep, none more than it holds.

    What a value lacks for its share is dealt to the others by their shares,
    so that the targets sum to `tokens` if the cells hold as many.
    """
    spark = cells.sparkSession
    held = cells.groupBy(name).agg(F.sum("tokens").alias("held"))
    if given is None:
        wishes = held.withColumn("wish", F.pow("held", F.lit(FLATTENING)))
    else:
        wishes = held.join(spark.createDataFrame(list(given.items()), f"{name} string, wish double"), name)
    wishes = storage.stored(wishes, "wishes")
    rate = 0.0  # tokens for each unit of a wish; it rises until all are dealt
    while True:
        short = F.col("wish") * rate >= F.col("held")
        sums = wishes.agg(F.sum(F.when(short, F.col("held"))).alias("spent"), F.sum(F.when(~short, F.col("wish"))).alias("open")).first()
        higher = (tokens - (sums.spent or 0)) / sums.open if sums.open else rate
        if higher <= rate * (1 + 1e-9):
            break
        rate = higher
    return wishes.select(name, F.least(F.col("wish") * rate, F.col("held")).alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | None], kept_tokens: float = KEPT_TOKENS) -> DataFrame:
    """`cells` (one column for each target, and `tokens`) with `weight`, the tokens that each cell keeps.

    A target maps values to shares, which are rescaled to sum to one; values
    that it does not list get nothing.  None stands for the natural shares,
    flattened.  A value that holds less than its share is kept whole, and the
    others make up for it.  If the cells that all targets list hold less than
    the kept part, they are kept whole.
    """
    spark = cells.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return storage.write_and_read(df, storage.fresh_path(spark, name))

    wanted = F.lit(True)
    for name, given in targets.items():
        if given is not None:
            wanted &= F.coalesce(F.col(name).isin([value for value, share in given.items() if share > 0]), F.lit(False))
    tokens, open_tokens = (n or 0 for n in cells.agg(F.sum("tokens"), F.sum(F.when(wanted, F.col("tokens")))).first())
    kept = min(tokens * kept_tokens, open_tokens)
    wishes = {name: _targets(cells.where(wanted), name, given, kept) for name, given in targets.items()}
    wishes = {name: stored(wish, "targets") for name, wish in wishes.items()}
    fitted = cells.withColumn("weight", F.when(wanted, F.col("tokens") * F.lit(float(kept_tokens))).otherwise(0.0))
    for _ in range(MOST_ROUNDS if tokens else 0):
        before = fitted.withColumnRenamed("weight", "before")
        for name, wish in wishes.items():
            sums = fitted.groupBy(name).agg(F.sum("weight").alias("held")).join(wish, name, "left")
            scaled = F.col("weight") * F.coalesce(F.try_divide("target", "held"), F.lit(0.0))
            fitted = fitted.join(sums, name).select(*targets, "tokens", F.least(scaled, F.col("tokens")).alias("weight"))
            fitted = stored(fitted, "cells")
        moved = fitted.join(before, list(targets)).agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0]
        if moved <= TOLERANCE * tokens:
            break
    return fitted


def mix_documents(
    docs: DataFrame,
    source: Column,
    language: Column,
    topic: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    targets: Mapping[str, Mapping[str, float] | None] | None = None,
    kept_tokens: float = KEPT_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Every row of `docs` with its probability in the mix, and whether it is drawn.

    Columns: `document` (a struct of all columns of `docs`, so no name can
    clash), `source`, `language`, `topic`, `tokens`, `probability` and `kept`.
    `targets` has shares for any of source, language and topic.  A null source,
    language or topic counts as an empty name, a null or empty text as one
    token.  Draws depend on id, text and `seed` only: a job that runs again
    draws the same, and equal rows share their fate.
    """
    names = ["source", "language", "topic"]
    keys = [F.coalesce(key.cast("string"), F.lit("")).alias(name) for name, key in zip(names, (source, language, topic))]
    rows = docs.select(F.struct("*").alias("document"), *keys, token_count(F.col(text_col)).alias("tokens"))
    rows = storage.stored(rows, "keyed_documents")  # texts are searched once; counting reads only the short columns
    cells = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    cells = storage.write_and_read(cells, storage.fresh_path(docs.sparkSession, "cells"))
    fitted = rake(cells, {name: (targets or {}).get(name) for name in names}, kept_tokens)
    chances = fitted.select(*names, (F.col("weight") / F.col("tokens")).alias("probability"))

    document = F.col("document")
    draw = F.pmod(F.xxhash64(document[id_col], document[text_col], F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    mixed = rows.join(chances, names)
    return mixed.select("document", *names, "tokens", "probability", (draw < F.col("probability")).alias("kept"))
