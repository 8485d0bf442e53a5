"""Personal data in texts, found by weak supervision with Spark SQL functions.

Strict rules find e-mail addresses, IP addresses, card numbers and phone numbers
that are taken as they are. Loose patterns find more that might be some. Three
labelers vote on every find: one by its format, one by word lists applied to the
words before it, one by the characters around it. Expectation-maximisation
estimates how far each labeler can be trusted from how often they agree, and the
probabilities that follow train a classifier (naive Bayes) over the features of
a find, which decides on the loose ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.session import cut_lineage

KINDS = ["email", "ip", "card", "phone"]

#: Matches of these are leftmost and don't overlap. A match starts where a run of
#: its characters starts, or where the last match ended (\G), so that long runs
#: aren't searched again from each of their characters.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(] ?(?:at|AT|@) ?[\])] ?[A-Za-z0-9-]{1,63}+"
             r"(?:(?:\.| ?[\[(] ?(?:dot|DOT) ?[\])] ?)[A-Za-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}+:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9+])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[.-])[0-9]{3,4}[ .-][0-9]{3,5}(?![0-9])",
}
#: Words that come before personal data, and before other numbers, in English,
#: German, French and Spanish.
CONTACT_WORDS = ["address", "adresse", "anruf", "call", "card", "carte", "contact", "correo", "courriel",
                 "email", "fax", "host", "handy", "kontakt", "llame", "mail", "mobile", "mobil", "phone",
                 "server", "tarjeta", "tel", "telefon", "telefono", "teléfono", "téléphone", "visa", "write"]
OTHER_WORDS = ["article", "artikel", "bestellung", "build", "commande", "date", "factura", "facture", "id",
               "invoice", "isbn", "issn", "order", "page", "part", "pedido", "rechnung", "ref", "release",
               "serial", "seite", "version"]
ROUNDS = 30

_FIND = ("array<struct<kind:string,start:int,end:int,hit:string,before:string,after:string,strict:boolean>>")


def _finds(kind: str, strict: bool, hits: str, gaps: str) -> Column:
    """Matches with their places, from the matches and the text between them."""
    return F.expr(f"""
        if(size({hits}) = 0, cast(array() as {_FIND}), aggregate(
            sequence(0, size({hits}) - 1),
            named_struct('at', 0, 'found', cast(array() as {_FIND})),
            (s, i) -> named_struct(
                'at', s.at + length({gaps}[i]) + length({hits}[i]),
                'found', concat(s.found, cast(array(named_struct(
                    'kind', '{kind}', 'start', s.at + length({gaps}[i]),
                    'end', s.at + length({gaps}[i]) + length({hits}[i]), 'hit', {hits}[i],
                    'before', right({gaps}[i], 24), 'after', left({gaps}[i + 1], 1),
                    'strict', {str(strict).lower()})) as {_FIND}))),
            s -> s.found))""")


def _valid(find: Column) -> Column:
    """The rules that a strict match must pass besides its pattern."""
    hit, digits = find["hit"], F.regexp_replace(find["hit"], "[^0-9]", "")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return F.when(find["kind"] == "ip", hit.rlike(rf"^{octet}(?:\.{octet}){{3}}$")) \
        .when(find["kind"] == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)) \
        .when(find["kind"] == "phone", F.length(digits).between(9, 15)).otherwise(True)


def add_finds(docs: DataFrame) -> DataFrame:
    """Add a column personal_finds: strict matches by kind and start, then loose ones
    that don't overlap them."""
    text = F.coalesce("text", F.lit(""))
    patterns = {f"_{kind}_{name}": (kind, name == "strict", pattern)
                for name, own in (("strict", STRICT), ("loose", LOOSE)) for kind, pattern in own.items()}
    hits = docs.select(*docs.columns, *[
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(f"{name}_hits")
        for name, (_, _, pattern) in patterns.items()])
    gaps = hits.select("*", *[
        F.when(F.size(f"{name}_hits") > 0, F.split(text, pattern, -1)).alias(f"{name}_gaps")
        for name, (_, _, pattern) in patterns.items()])
    found = {name: _finds(kind, strict, f"{name}_hits", f"{name}_gaps")
             for name, (kind, strict, _) in patterns.items()}
    both = gaps.select(
        *docs.columns,
        F.filter(F.concat(*[c for n, c in found.items() if patterns[n][1]]), _valid).alias("_strict_finds"),
        F.concat(*[c for n, c in found.items() if not patterns[n][1]]).alias("_loose_finds"))
    free = F.expr("filter(_loose_finds, l -> not exists(_strict_finds, s -> l.start < s.end and s.start < l.end))")
    return both.select(*docs.columns, F.concat("_strict_finds", free).alias("personal_finds"))


def _words(find: Column, words: list[str]) -> Column:
    return F.lower(find["before"]).rlike(rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})")


def _votes(find: Column) -> list[Column]:
    """Each labeler's vote on a find: 1 for personal data, -1 against it, 0 for none."""
    neat = find["strict"] | find["hit"].rlike(r"^\(|@|(?i)\b(?:at|dot)\b|^0")
    plain = find["hit"].rlike(r"^[0-9]+[.][0-9]+[.][0-9]+$")
    joined = find["before"].rlike(r"[\p{L}0-9_/=#-]$") | find["after"].rlike(r"^[\p{L}0-9_/=#-]")
    apart = find["before"].rlike(r"(?:^|[\s:;,(<\"'])$")
    return [F.when(neat, 1).when(plain, -1).otherwise(0),
            F.when(_words(find, CONTACT_WORDS), 1).when(_words(find, OTHER_WORDS), -1).otherwise(0),
            F.when(joined, -1).when(apart, 1).otherwise(0)]


def _features(find: Column) -> Column:
    """Names of a find's features, each from a small fixed set."""
    digits = F.length(F.regexp_replace(find["hit"], "[^0-9]", ""))
    form, words, around = _votes(find)
    return F.array(
        F.concat(F.lit("format "), find["kind"], F.lit(" "), form.cast("string")),
        F.concat(F.lit("words "), words.cast("string")), F.concat(F.lit("around "), around.cast("string")),
        F.concat(F.lit("digits "), F.least(digits, F.lit(20)).cast("string")))


def fit_weights(found: DataFrame) -> dict[str, float]:
    """Weight of each feature for the classifier, with the offset under "".

    Labelers and classifier are trained on all finds, counted by votes and
    features: a table that has a few thousand rows at most, whatever the corpus.
    """
    finds = found.select(F.explode("personal_finds").alias("find"))
    find = F.col("find")
    counted = finds.select(F.array(*_votes(find)).alias("votes"), _features(find).alias("features")) \
        .groupBy("votes", "features").agg(F.count("*").cast("double").alias("n"))
    chance = """1 / (1 + exp(-(ln(p.prior / (1 - p.prior)) + aggregate(sequence(0, 2), 0D,
        (t, j) -> t + r.votes[j] * ln(p.trust[j] / (1 - p.trust[j]))))))"""
    start = "named_struct('prior', 0.5D, 'trust', array(0.8D, 0.8D, 0.8D))"
    fitted = counted.agg(F.collect_list(F.struct("votes", "features", "n")).alias("rows")).withColumn("p", F.expr(f"""
        aggregate(sequence(1, {ROUNDS}), {start}, (p, i) -> named_struct(
            'prior', (1 + aggregate(rows, 0D, (t, r) -> t + r.n * {chance})) / (2 + aggregate(rows, 0D, (t, r) -> t + r.n)),
            'trust', transform(array(0, 1, 2), k ->
                (4 + aggregate(rows, 0D, (t, r) -> t + r.n * abs(r.votes[k]) * if(r.votes[k] > 0, {chance}, 1 - {chance})))
                / (5 + aggregate(rows, 0D, (t, r) -> t + r.n * abs(r.votes[k]))))))"""))
    soft = fitted.select("p", F.explode("rows").alias("r")).select(
        F.col("r.n").alias("n"), F.expr(chance).alias("chance"), F.explode(F.array_append("r.features", "")).alias("feature"))
    sums = soft.groupBy("feature").agg(F.sum(F.expr("n * chance")).alias("yes"), F.sum(F.expr("n * (1 - chance)")).alias("no"))
    total = lambda column: F.max(F.when(F.col("feature") == "", F.col(column))).over(Window.partitionBy())
    offset = F.log((total("yes") + 1) / (total("no") + 1))
    weight = F.log((F.col("yes") + 1) / (F.col("no") + 1)) - offset
    rows = sums.select("feature", F.when(F.col("feature") == "", offset).otherwise(weight).alias("weight")).collect()
    return {r.feature: r.weight for r in rows}


def add_spans(found: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Turn personal_finds into personal_spans: (kind, start, end, strict) of what is
    personal data, by kind as in KINDS, then start. Places count code points."""
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights \
        else F.create_map(F.lit(""), F.lit(-1.0))
    score = lambda find: F.aggregate(_features(find), F.coalesce(table[F.lit("")], F.lit(-1.0)),
                                     lambda total, name: total + F.coalesce(table[name], F.lit(0.0)))
    order = F.array(*map(F.lit, KINDS))
    spans = F.transform(
        F.filter("personal_finds", lambda f: f["strict"] | (score(f) > 0)),
        lambda f: F.struct(F.array_position(order, f["kind"]).alias("place"), f["start"].alias("start"),
                           f["end"].alias("end"), f["kind"].alias("kind"), f["strict"].alias("strict")))
    return found.withColumn("personal_spans", F.array_sort(spans)).drop("personal_finds")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, personal_spans) of every document.

    Null and empty texts have no spans. Repeated rows come out as often as they
    came in; other columns are ignored.
    """
    found = cut_lineage(add_finds(docs.select("doc_id", "text")).drop("text"), "personal-data")
    return add_spans(found, fit_weights(found))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Documents with each span of personal data replaced by its kind, as in [email].

    Of spans that overlap, the first counts, and the text up to the end of the
    others goes too. All columns and rows stay; a null text stays null.
    """
    whole = docs.select(F.struct("*").alias("row"), "text")
    found = cut_lineage(add_finds(whole), "personal-data")
    marked = add_spans(found, fit_weights(found))
    text = F.expr("""if(size(personal_spans) = 0, text, aggregate(
        array_sort(transform(personal_spans, s -> named_struct('start', s.start, 'end', s.end, 'kind', s.kind))),
        named_struct('at', 0, 'parts', cast(array() as array<string>)),
        (m, s) -> named_struct('at', greatest(m.at, s.end), 'parts', if(s.start < m.at, m.parts, concat(m.parts,
            array(substring(text, m.at + 1, s.start - m.at), concat('[', s.kind, ']'))))),
        m -> concat(array_join(m.parts, ''), substring(text, m.at + 1))))""")
    return marked.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
