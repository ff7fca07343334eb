"""Toxicity scores from a weighted grammar of clauses.

Words are read as symbols: insult, threatening verb, the people that a clause is about,
negation, reporting verb, comma, sentence end or anything else. Four small transducers rewrite
the symbols in turn: what somebody reports, what is negated, an insult aimed at somebody in
the same clause, and somebody who threatens somebody. They are composed into one machine, so
every text is read once.

What remains is weighted and combined. An aimed insult or a threat makes a text toxic by
itself. An insult aimed at nobody counts by half, so it takes several different ones. A word
that comes again counts once, with its worst clause, so a text's length adds nothing.

The insult words, or the beginnings that inflected insults share, are learned from labelled
texts, in whatever languages those have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import prod

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hashing import slices
from tallyspark.session import materialize

THRESHOLD = 0.7
#: Labelled texts that the insult words are learned from, picked by hash.
TRAINING_TEXTS = 12_000
MIN_LETTERS = 4
#: A beginning counts as insulting when so many texts, this share of the toxic ones and this
#: share of its own texts speak for it.
MIN_TEXTS = 4
MIN_SHARE = 0.02
MIN_PRECISION = 0.8
#: What a beginning weighs in a word that the labelled texts don't have.
UNSEEN_WORD = 0.6

#: A word that fewer of its texts speak for is no insult.
MIN_WEIGHT = 0.3

# Beginnings of threatening verbs and the endings they take, in English, German, French and Spanish.
_THREATS = re.compile(
    r"(?:beat|burn|destroy|hurt|kill|murder|punch|shoot|stab|stabb|strangl)(?:e|s|es|ed|en|ing)?|shot|burnt"
    r"|(?:töt|ermord|erschieß|erstech|verprügel|umbring)(?:e|en|et|st|est|t|te|ten|n)?|getötet|umgebracht"
    r"|(?:tu|frapp|poignard|étrangl)(?:er|e|es|ent|é|ée|erai|era|erons|eront)"
    r"|(?:mat|golpe|apuñal|estrangul)(?:ar|o|a|an|é|ó|aré|ará|aremos|arán|aron)")
# Who a clause is about. Subjects can threaten; others can be insulted or threatened, or both.
_PEOPLE = {
    "S": "i we someone somebody ich wir jemand je nous yo nosotros alguien",
    "P": "he she they er sie il elle ils elles él ella ellos ellas",
    "A": "your yours du dein deine deinen ihr euer eure tu ton votre vos usted ustedes",
    "T": "you him her them ihn ihm lui",
    "C": "dich dir euch te toi vous ti os",
}
_NEGATIONS = ("not no never isn't aren't don't won't didn't wouldn't can't cannot nicht nie niemals kein keine keinen "
              "pas jamais nunca jamás")
_REPORTS = ("said says called calls quoted reported wrote sagte schrieb nannte dit disait appelé dijo llamó")
SYMBOL_OF = {word: symbol for symbol, words in {**_PEOPLE, "N": _NEGATIONS, "R": _REPORTS}.items() for word in words.split()}

Machine = dict[tuple[int, str], tuple[int, str]]
PEOPLE = "".join(_PEOPLE)
SYMBOLS = "OIVNR,." + PEOPLE


def _machine(arcs: dict[tuple[int, str], tuple[int, str]], states: int, ends: str, symbols: str) -> Machine:
    """A letter transducer: listed arcs, a return to state 0 at ``ends``, else unchanged."""
    return {(s, c): arcs.get((s, c), (0 if c in ends else s, c)) for s in range(states) for c in symbols}


def compose(first: Machine, second: Machine) -> Machine:
    """The machine that reads what ``first`` reads and writes what ``second`` makes of it."""
    names, todo, arcs = {(0, 0): 0}, [(0, 0)], {}
    while todo:
        a, b = todo.pop()
        for state, symbol in first:
            if state != a:
                continue
            a_next, between = first[a, symbol]
            b_next, out = second[b, between]
            if (a_next, b_next) not in names:
                names[a_next, b_next] = len(names)
                todo.append((a_next, b_next))
            arcs[names[a, b], symbol] = (names[a_next, b_next], out)
    return arcs


def _threats(within: int = 4) -> dict[tuple[int, str], tuple[int, str]]:
    """Arcs that write K where a subject's threatening verb meets its object.

    The verb comes ``within`` as many words behind the subject and its object behind it, or
    before it if the object is one that may stand there. States count down the words left:
    first with a subject, then with an object too, then with the verb.
    """
    subject, both, verb = 0, within, 2 * within
    arcs = {}
    for state in range(3 * within + 1):
        left = state and (state - 1) % within
        for c in SYMBOLS + "rnD":
            if c in ",.":
                continue
            after = state - 1 if left else 0
            if c in "SP" and state <= both:
                after = subject + within
            elif c == "C" and 0 < state <= both:
                after = both + within
            elif c == "V" and 0 < state <= both:
                after = verb + within
            arcs[state, c] = after, c if c in "IDrn" else "O"
        if state > verb:
            arcs |= {(state, c): (0, "K") for c in "TC"}
        elif state > both:
            arcs[state, "V"] = 0, "K"
    return arcs


# written symbols: r reported insult, n negated insult, D aimed insult, K threat
_REPORTED = _machine({(0, "R"): (1, "O"), (1, "I"): (1, "r"), (1, "V"): (1, "O")}, 2, ".", SYMBOLS)
_NEGATED = _machine(
    {(s, "N"): (3, "O") for s in range(4)}
    | {(s, c): (s - 1, "n" if c in "Ir" else "O") for s in (1, 2, 3) for c in "OIVr"}, 4, ",.", SYMBOLS + "r")
_AIMED = _machine({(0, c): (1, c) for c in PEOPLE if c != "S"} | {(1, "I"): (1, "D")}, 2, ",.", SYMBOLS + "rn")
_THREATENED = _machine(_threats(), 13, ",.", SYMBOLS + "rnD")
GRAMMAR = compose(compose(compose(_REPORTED, _NEGATED), _AIMED), _THREATENED)

_SHARE = {"I": 0.6, "D": 1.0, "r": 0.25, "n": 0.1}
_THREAT_WEIGHT = 0.8
_TOKEN = re.compile(r"([^\W\d_]+(?:'[^\W\d_]+)?)|([.!?\n]+)|([,;:|()])")


class ClauseScorer:
    """Scores texts with the grammar, insulting word beginnings and the known words of those."""

    def __init__(self, insults: dict[str, float], words: dict[str, float]):
        self.insults, self.words = insults, words
        self.heads = {start[:MIN_LETTERS] for start in insults}
        self.lengths = sorted({len(start) for start in insults})

    def weight(self, word: str) -> float:
        known = self.words.get(word)
        if known is not None:
            return known
        return UNSEEN_WORD * max((self.insults.get(word[:n], 0.0) for n in self.lengths if n <= len(word)), default=0.0)

    def score(self, text: str | None) -> float:
        state, worst = 0, {}
        for word, end, comma in _TOKEN.findall((text or "").lower()):
            weight = 0.0
            if not word:
                symbol = "." if end else ","
            elif word[:MIN_LETTERS] in self.heads and (weight := self.weight(word)) >= MIN_WEIGHT:
                symbol = "I"
            else:
                symbol = SYMBOL_OF.get(word) or SYMBOL_OF.get(word.partition("'")[0]) or ("V" if _THREATS.fullmatch(word) else "O")
            state, out = GRAMMAR[state, symbol]
            if out in _SHARE:
                worst[word] = max(worst.get(word, 0.0), weight * _SHARE[out])
            elif out == "K":
                worst["K"] = _THREAT_WEIGHT
        return 1 - prod(1 - weight for weight in worst.values())


def learn_insults(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> tuple[dict[str, float], dict[str, float]]:
    """Insulting word beginnings, and the known words that have them, each with its weight.

    A weight is the share of toxic texts among those that use the word or beginning.
    ``labels`` holds ``doc_id`` and ``toxic``; at most ``most`` labelled texts are read. Of
    beginnings that extend one another the shortest one that is precise enough is kept.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))
    toxic = chosen.where("toxic = 1").count()
    words = materialize(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(
            F.lower("text"), F.lit(r"(\p{L}+)")))).alias("word"))
        .where(F.length("word") >= MIN_LETTERS)
        .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("texts")))
    lengths = F.sequence(F.lit(MIN_LETTERS), F.least(F.length("word"), F.lit(24)))
    starts = (words.select("bad", "texts", F.explode(F.transform(
                  lengths, lambda n: F.substring("word", F.lit(1), n))).alias("start"))
              .groupBy("start").agg(F.sum("bad").alias("bad"), F.sum("texts").alias("texts"))
              .where((F.col("bad") >= max(MIN_TEXTS, MIN_SHARE * toxic))
                     & (F.col("bad") >= MIN_PRECISION * F.col("texts"))))
    insults: dict[str, float] = {}
    for row in sorted(starts.collect(), key=lambda r: (len(r["start"]), r["start"])):
        if not any(row["start"][:n] in insults for n in range(MIN_LETTERS, len(row["start"]))):
            insults[row["start"]] = row["bad"] / row["texts"]
    known: dict[str, float] = {}
    if insults:
        begins = F.col("word").rlike("^(" + "|".join(insults) + ")")
        for row in words.where(begins & (F.col("texts") > 1)).collect():
            prior = max(w for start, w in insults.items() if row["word"].startswith(start)) * UNSEEN_WORD
            known[row["word"]] = min((row["bad"] + prior) / (row["texts"] + 1), 0.999)
    return insults, known


def score_toxicity(docs: DataFrame, insults: tuple[dict[str, float], dict[str, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row's whole text.

    Null and empty texts score 0. Repeated rows and null ids are kept; other columns are
    ignored. ``insults`` comes from ``learn_insults``; without any, only threats count.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ClauseScorer(*insults)
        for batch in batches:
            for rows in slices(batch, "text"):
                yield pa.record_batch([rows["doc_id"], pa.array(map(scorer.score, rows["text"].to_pylist()), pa.float64())],
                                      ["doc_id", "score"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(score, f"doc_id {kind}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing, by its id's checksum."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; insults are learned from labels that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return score_toxicity(docs, learn_insults(docs, labels)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
