"""Personal data replaced by surrogates, in DataFrame functions throughout.

Found entities get a keyed replacement of the same type and form: digits for digits, a
card number that passes the check-digit rule, a mail address in a reserved domain, a name
of the same gender and script.  One entity has one surrogate in the whole corpus, however
it is written, and no two entities share one: surrogates are compared over the corpus and
drawn again until they are distinct.  First names and surnames are entities of their own,
so a person named in full and later by surname only stays the same person.  A title or a
common first name marks a name; once it is known, the rest of the document is searched for
its parts by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import kept
from barlake.llm.text_spans import find_spans, rewrite_spans

#: Titles that mark a person's name, by gender.
TITLES = {
    "female": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "Г-жа"),
    "male": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Г-н"),
}
#: Titles of either gender.
OTHER_TITLES = ("Dr", "Prof", "Professor", "Doctor", "Д-р")
#: First names that mark a name without a title, by gender; names that are common words are left out.
GIVEN_NAMES = {
    "female": (
        "Alice", "Amanda", "Andrea", "Anna", "Barbara", "Carmen", "Catherine", "Charlotte", "Christine", "Claudia", "Elena", "Elizabeth", "Emily",
        "Emma", "Hannah", "Helen", "Isabel", "Jane", "Jennifer", "Jessica", "Julia", "Karen", "Katharina", "Laura", "Linda", "Lisa", "Lucia",
        "Margaret", "Maria", "María", "Marie", "Martina", "Mary", "Michelle", "Monika", "Nancy", "Nathalie", "Nicole", "Patricia", "Sabine",
        "Sandra", "Sarah", "Sofia", "Sophie", "Susan", "Ursula", "Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Татьяна",
    ),
    "male": (
        "Alexander", "Andreas", "Andrew", "Anthony", "Antonio", "Brian", "Carlos", "Charles", "Christopher", "Daniel", "David", "Edward", "Francisco",
        "François", "George", "Hans", "James", "Javier", "Jean", "John", "Jorge", "Joseph", "José", "Juan", "Jürgen", "Kevin", "Klaus", "Luis",
        "Manuel", "Matthew", "Michael", "Michel", "Miguel", "Nicolas", "Patrick", "Paul", "Pedro", "Peter", "Philippe", "Pierre", "Richard",
        "Robert", "Stefan", "Steven", "Thomas", "William", "Wolfgang", "Алексей", "Андрей", "Владимир", "Дмитрий", "Иван", "Михаил", "Сергей",
    ),
}
#: First names for surrogates, by gender and script.
FIRST_NAMES = {
    ("female", "latin"): ("Anna", "Clara", "Elena", "Emma", "Irene", "Julia", "Laura", "Lucia", "Maria", "Nina", "Paula", "Sofia"),
    ("male", "latin"): ("Adam", "Bruno", "Daniel", "David", "Felix", "Hugo", "Jonas", "Leon", "Lucas", "Martin", "Oscar", "Simon"),
    ("female", "cyrillic"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"),
    ("male", "cyrillic"): ("Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"),
}
#: Syllables of surrogate surnames, and of first names once the list above is used up, by script.
SYLLABLES = {
    "latin": ("ba", "den", "fo", "gar", "hil", "ka", "lin", "mor", "na", "per", "ros", "sel", "ta", "ver", "wen", "zo"),
    "cyrillic": ("ба", "ве", "го", "дар", "жи", "ка", "лен", "мо", "на", "пе", "рос", "се", "та", "фи", "хо", "ша"),
}

#: Endings of first names made of syllables, by gender and script.
ENDINGS = {("female", "latin"): "na", ("male", "latin"): "ton", ("female", "cyrillic"): "на", ("male", "cyrillic"): "тон"}

_TITLE = "|".join([*(title for titles in TITLES.values() for title in titles), *OTHER_TITLES])
_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_NAME = "\\p{Lu}[\\p{L}'-]{1,40}"
#: A day or month with its year, which is no phone number.
_DATE = "\\d\\d[ /.-](?:\\d\\d[ /.-])?(?:19|20)\\d\\d(?!\\d)"
#: What tells ten digits of a phone number from a time or an order number: a sign between or before them, or a word.
_DIALLED = "(?:(?=[+(]|\\d{3}[ .-]|\\d{6}[ .-])|(?<=(?i:phone|call|mobile|tel|fax)[.:]{0,2} {0,2}))"
#: Phone numbers: international with 7 to 12 digits after the country, national with a leading 0, and groups of 3, 3 and 4.
_PHONES = (
    "(?<![\\d+])(?<!\\d[.,])(?:\\+|00 ?)[1-9]\\d{0,2}(?:[ ./()-]{0,3}\\d){7,12}(?!\\d)",
    f"(?<![\\d+(])(?<!\\d[.,/:-])(?!{_DATE})\\(?0[1-9](?:(?:\\.\\d\\d){{4}}|(?:\\)?(?: ?[/-] ?| )?\\d){{7,10}})(?!\\d)",
    f"(?<![\\d+(]){_DIALLED}" "(?:\\+\\d{1,3}[ .-]?)?(?:\\(\\d{2,4}\\)|\\d{3})[ .-]?\\d{3}[ .-]?\\d{4}(?!\\d)",
)
#: Kinds with their patterns; of those that can begin with the same character the first that matches counts.
KINDS = {
    "email": "(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\\.[A-Za-z0-9-]+)+",
    "ip": "(?<![\\d.])(?:(?:25[0-5]|2[0-4]\\d|1?\\d?\\d)\\.){3}(?:25[0-5]|2[0-4]\\d|1?\\d?\\d)(?![\\d]|\\.\\d)",
    "iban": "(?<![A-Za-z0-9])[A-Z]{2}\\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "card": "(?<!\\d)\\d{4}([ -]?)\\d{4}\\%d\\d{4}\\%d\\d{4}(?!\\d)",
    "phone": "|".join(_PHONES),
    "name": f"(?<!\\p{{L}})(?:(?:{_TITLE})\\.?|{_GIVEN}) {_NAME}(?:(?<!'s) (?!(?:{_TITLE})(?!\\p{{L}})){_NAME})*+",
}
#: Kinds that the parts of a name have.
NAMES = ("female", "male", "surname")


def _opening(character: str, *kinds: str) -> str:
    """A pattern of kinds whose matches begin with ``character``; most places in a text are passed over at that."""
    return f"(?={character})(?:{'|'.join(KINDS[kind] for kind in kinds)})"


_OTHERS = f"{_opening('[0-9(+]', 'ip', 'card', 'phone')}|{_opening('\\p{Lu}', 'iban', 'name')}"
#: The card pattern refers to its own separator, which is the second group of the whole.
PATTERN = f"{KINDS['email']}|{_OTHERS}".replace("%d", "2")


def _mentions(text: Column) -> Column:
    """Whether anything in a text matches; only texts with an @ are searched for mail addresses."""
    return (text.contains("@") & text.rlike(KINDS["email"])) | text.rlike(_OTHERS.replace("%d", "1"))


def _kind(value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "\\D", ""))
    return (
        F.when(value.contains("@"), "email").when(value.rlike("^[A-Z]{2}\\d\\d"), "iban").when(value.rlike("^\\p{L}"), "name")
        .when(value.rlike("^(?:\\d{1,3}\\.){3}\\d{1,3}$"), "ip").when((digits == 16) & ~value.rlike("^(?:\\+|00 ?[1-9])"), "card").otherwise("phone")
    )


def _entity(kind: Column, value: Column) -> Column:
    """What all ways of writing an entity have in common."""
    digits = F.regexp_replace(value, "\\D", "")
    return F.when(kind.isin("card", "phone"), digits).when(kind == "iban", F.replace(value, F.lit(" "), F.lit(""))).otherwise(F.lower(value))


def _number(seed: Column, part: int, size: int) -> Column:
    """A number below ``size`` from one of eight parts of a hexadecimal seed."""
    return (F.conv(F.substring(seed, 1 + 8 * part, 8), 16, 10).cast("long") % size).cast("int")


def _pick(seed: Column, part: int, values: tuple[str, ...]) -> Column:
    return F.get(F.array(*map(F.lit, values)), _number(seed, part, len(values)))


def _digits(seed: Column, n: int) -> Column:
    return F.concat(*(F.lpad(_number(seed, part, 1000).cast("string"), 3, "0") for part in range((n + 2) // 3)))


def _check_digit(digits: Column) -> Column:
    """The last digit that makes 15 digits a valid card number."""
    total = sum((
        F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substring(digits, k, 1).cast("int")) if k % 2
        else F.substring(digits, k, 1).cast("int") for k in range(1, 16)
    ), F.lit(0))
    return ((10 - total % 10) % 10).cast("string")


def _account(entity: Column, seed: Column) -> Column:
    """An account number of the same country and form, with other digits and the check digits that fit them."""
    country, rest = F.substring(entity, 1, 2), _in_form(F.substring(entity, 5, 30), F.repeat(_digits(seed, 21), 2))
    # Letters count as 10 to 35; the country and two zeros go to the end.
    values = F.transform(F.split(F.concat(rest, country, F.lit("00")), ""), lambda c: F.conv(c, 36, 10).cast("int"))
    left = F.aggregate(values, F.lit(0), lambda total, x: (total * F.when(x > 9, 100).otherwise(10) + x) % 97)
    return F.concat(country, F.lpad((98 - left).cast("string"), 2, "0"), rest)


def _syllables(seed: Column, letters: str, n: int) -> Column:
    return F.concat(*(_pick(seed, part, SYLLABLES[letters]) for part in range(1, 1 + min(n, 7))))


def _surrogate(kind: Column, entity: Column, seed: Column, draw: int) -> Column:
    """The surrogate of an entity; only the digits of phones and cards, accounts without spaces, and names in lower case.

    Names grow longer with each draw, so there are always enough of them.
    """
    digits = _digits(seed, 21)
    card = F.concat(F.substring(entity, 1, 1), F.substring(digits, 1, 14))
    local = F.translate(F.substring(seed, 1, 12), "0123456789", "ghijkmnpqr")
    address = F.concat_ws(".", *(F.lit(1) + _number(seed, part, 223) for part in range(4)))
    script = F.when(entity.rlike("\\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    name = F.when(script == "latin", _syllables(seed, "latin", 4 + draw)).otherwise(_syllables(seed, "cyrillic", 4 + draw))
    for (gender, letters), listed in FIRST_NAMES.items():
        given = F.concat(_syllables(seed, letters, 2 + draw), F.lit(ENDINGS[gender, letters])) if draw else F.lower(_pick(seed, 0, listed))
        name = F.when((kind == gender) & (script == letters), given).otherwise(name)
    return (
        F.when(kind == "email", F.concat(local, F.lit("@example.org"))).when(kind == "ip", address).when(kind == "iban", _account(entity, seed))
        .when(kind == "card", F.concat(card, _check_digit(card))).when(kind.isin(*NAMES), name)
        .otherwise(F.concat(F.substring(entity, 1, 1), F.substring(digits, 1, F.length(entity) - 1)))
    )


def _in_form(value: Column, digits: Column, places: str = "\\d") -> Column:
    """``digits`` set into the ``places`` of ``value``; all else stays."""
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("text"))

    def step(state: Column, c: Column) -> Column:
        number = c.rlike(places)
        new = F.when(number, F.substring(digits, state["at"], F.lit(1))).otherwise(c)
        return F.struct((state["at"] + number.cast("int")).alias("at"), F.concat(state["text"], new).alias("text"))

    return F.aggregate(F.split(value, ""), start, step, lambda state: state["text"])


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A distinct surrogate for each distinct (kind, entity): adds ``surrogate``.

    Of entities that draw the same surrogate one keeps it; the others, and those that drew
    an entity of the corpus or one that is taken, draw again.
    """
    entities = kept(entities.select("kind", "entity").distinct())
    taken = entities.select("kind", F.col("entity").alias("surrogate"))
    waiting, done, draw = entities, None, 0
    while True:
        seed = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "entity", F.lit(str(draw))), 256)
        drawn = waiting.select("kind", "entity", _surrogate(F.col("kind"), F.col("entity"), seed, draw).alias("surrogate"))
        drawn = drawn.join(taken, ["kind", "surrogate"], "left_anti")
        first = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")).select("kind", "entity", "surrogate")
        done = kept(first if done is None else done.unionByName(first))
        waiting = kept(entities.join(done, ["kind", "entity"], "left_anti"))
        if waiting.isEmpty():
            return done
        taken, draw = entities.select("kind", F.col("entity").alias("surrogate")).unionByName(done.select("kind", "surrogate")), draw + 1


def _again(names: Column) -> Column:
    """A pattern of all kinds and of these parts of names, capitalised, without a title."""
    listed = F.array_join(F.reverse(F.array_sort(F.array_distinct(names["entity"]))), "|")
    return F.concat(F.lit(f"{PATTERN}|(?=\\p{{Lu}})(?<!\\p{{L}})(?iu:"), listed, F.lit(")(?!\\p{L})"))


def _parts(hit: Column, names: Column | None = None) -> Column:
    """What is replaced in a hit: (start, end, value, kind); of a name each part by itself.

    A part without a title has the kind that it has in ``names``, (entity, kind) of the
    document's titled ones; what is both a first name and a surname counts as a surname.
    """
    value, kind = hit["value"], _kind(hit["value"])
    title = F.regexp_extract(value, f"^(?:{_TITLE})\\.? ", 0)
    bare = F.regexp_replace(F.substring(value, F.length(title) + 1, F.length(value)), "['-]s?\\z", "")
    given = F.split(bare, " ")[0]
    words = find_spans(bare, "[^ ]+")
    plain = F.rtrim(title, F.lit(". "))
    female = plain.isin(*TITLES["female"]) | (~plain.isin(*TITLES["male"]) & given.isin(*GIVEN_NAMES["female"]))
    gender = F.when(female, "female").otherwise("male")
    start = hit["start"] + F.length(title)
    part = lambda start, end, value, kind: F.struct(start.alias("start"), end.alias("end"), value.alias("value"), kind.alias("kind"))
    of_name = lambda word: F.when(word["end"] == F.length(bare), "surname").otherwise(gender)
    named = F.transform(words, lambda word: part(start + word["start"], start + word["end"], word["value"], of_name(word)))
    if names is not None:
        known = F.array_max(F.filter(names, lambda name: name["entity"] == F.lower(value))["kind"])
        named = F.when((title == "") & ~value.contains(" "), F.array(part(hit["start"], hit["end"], value, known))).otherwise(named)
    return F.when(kind == "name", named).otherwise(F.array(part(hit["start"], hit["end"], value, kind)))


def _names(found: Column) -> Column:
    """(entity, kind) of the parts of all names among the hits."""
    parts = F.flatten(F.transform(F.filter(found, lambda hit: _kind(hit["value"]) == "name"), lambda hit: _parts(hit)))
    return F.array_distinct(F.transform(parts, lambda x: F.struct(_entity(x["kind"], x["value"]).alias("entity"), x["kind"].alias("kind"))))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the entities in ``text`` replaced, and ``n_entities``, how many were.

    ``key`` decides the surrogates: the same key gives the same ones in every run over the
    same rows.  First names and a surname are entities of their own; titles stay.  A null text stays
    null with no entities, and texts without any stay as they are.  Every row is kept; rows that repeat get the same text.  A column already called ``n_entities`` is replaced.
    """
    text = F.col("text").cast("string")
    hint = F.coalesce(_mentions(text), F.lit(False))
    docs = docs.drop("n_entities")
    scanned = docs.where(hint).select(F.struct("*").alias("_doc"), find_spans(text, PATTERN).alias("_found"), F.monotonically_increasing_id().alias("_row"))
    scanned = scanned.withColumn("_names", _names(F.col("_found")))
    again = find_spans(F.col("_doc.text").cast("string"), _again(F.col("_names")))
    scanned = kept(scanned.withColumn("_found", F.when(F.size("_names") > 0, again).otherwise(F.col("_found"))))
    hits = scanned.select("_row", "_names", F.explode("_found").alias("hit")).select("_row", F.inline(_parts(F.col("hit"), F.col("_names"))))
    hits = hits.withColumn("entity", _entity(F.col("kind"), F.col("value")))
    table = surrogates(hits, key)
    hits = hits.join(table, ["kind", "entity"])
    numbers = F.col("kind").isin("card", "phone", "iban")
    name = F.when(F.col("value") == F.upper("value"), F.upper("surrogate")).otherwise(F.initcap("surrogate"))
    replacement = F.when(numbers, _in_form(F.col("value"), F.col("surrogate"), "[0-9A-Z]")).when(F.col("kind").isin(*NAMES), name).otherwise(F.col("surrogate"))
    spans = hits.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("start", "end", replacement.alias("replacement")))).alias("_spans"))
    replaced = scanned.join(spans, "_row").withColumn("_new", rewrite_spans(F.col("_doc.text").cast("string"), F.col("_spans")))
    columns = [F.col("_new" if c == "text" else f"_doc.`{c}`").alias(c) for c in docs.columns]
    replaced = replaced.select(*columns, F.size("_spans").cast("long").alias("n_entities"))
    return docs.where(~hint).withColumn("n_entities", F.lit(0).cast("long")).unionByName(replaced)
