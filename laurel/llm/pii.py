"""Replace personal data with keyed surrogates of the same kind and format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.llm.common import bound, stored

# What is detected; all start where no letter or digit stands before.  Groups that
# may repeat without limit do so possessively, so that no text exhausts the stack.
EMAIL = r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]++)++"
# A masked secret such as ******** hides its value already.
SECRET = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?(?=[^\s\"']*[\p{L}\p{N}])[^\s\"']{6,}|[0-9A-Fa-f]{32,}(?![\p{L}\p{N}])"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
CARD = r"\d(?:[ -]?\d){12,18}(?!\d)"
LONG_ADDRESS = r"(?i:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe[89ab][0-9a-f])(?:(?::[0-9A-Fa-f]{1,4}){7}|(?::[0-9A-Fa-f]{1,4}){0,6}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\p{L}\p{N}])"
ACCOUNT = r"(?:(?=(?:[A-Z]*\d){10})[A-Z]{2}\d{2}[A-Z0-9]{11,30}|[A-Z]{2}\d{2} [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: \d[A-Z0-9]{0,2})?)(?![\p{L}\p{N}])"  # IBAN
SOCIAL = r"\d{3}-\d{2}-\d{4}(?!\d)"
NATIONAL = "|".join([  # phone numbers without a country, as written in several of them
    r"[2-9]\d{2}[ .]\d{3}[ .-]\d{4}(?!\d)",
    r"0\d{2,4}[ ./-]\d{3,4}[ -]\d{3,4}(?!\d)",
    r"0\d{1,4}[ /-]\d{5,8}(?!\d)",
    r"0\d(?:[ .-]\d{2}){4}(?!\d)",
    r"0[1-9]\d{8,9}(?!\d)",
    r"\(0\d{1,4}\) ?\d{3,4}[ -]?\d{3,4}(?!\d)",
    r"(?:8[ -]?)?\(\d{3,5}\)[ -]?\d{2,3}-\d{2}-\d{2}(?!\d)",
])
PHONE = rf"\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,}}(?:[ .-]?\d{{2,}}+)*+|\(\d{{3}}\) ?\d{{3}}-\d{{4}}|\d{{3}}-\d{{3}}-\d{{4}}(?!\d)|{NATIONAL}"
MEN, WOMEN = r"Mr|Herr|Monsieur|Señor|Sr|Господин|Г-н", r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Г-жа"
# Given names that tell a person without a title; none is a common word too.
KNOWN_WOMEN = (
    "Alice|Amanda|Amy|Andrea|Angela|Anna|Anne|Barbara|Birgit|Camille|Carmen|Caroline|Catherine|Christine|Claire|Clara|Claudia|Deborah|Diana|Elena|Elisabeth|"
    "Elizabeth|Emily|Emma|Eva|Fatima|Hannah|Heike|Helen|Helena|Isabel|Isabelle|Jane|Janet|Jennifer|Jessica|Joan|Julia|Julie|Karen|Karin|Katherine|Laura|Linda|Lisa|"
    "Lucy|Margaret|Maria|María|Marie|Martha|Mary|Melissa|Michelle|Monika|Nancy|Nicole|Nora|Olivia|Pamela|Patricia|Petra|Rachel|Rebecca|Sabine|Samantha|Sandra|Sara|"
    "Sarah|Sharon|Sophie|Stephanie|Susan|Susanne|Ursula|Vera|Алла|Анна|Вера|Дарья|Екатерина|Елена|Инна|Ирина|Лариса|Мария|Наталья|Нина|Ольга|Светлана|Софья|Татьяна"
)
KNOWN_MEN = (
    "Adam|Ahmed|Alexander|Andreas|Andrew|Anthony|Antonio|Benjamin|Brian|Bruno|Carlos|Charles|Christopher|Daniel|David|Donald|Edward|Eric|Felix|François|Gary|George|"
    "Gregory|Hans|Henry|Hugo|Jacob|James|Jason|Javier|Jean|Jeffrey|Joe|John|Jonas|Jonathan|José|Joseph|Joshua|Juan|Jürgen|Kenneth|Kevin|Klaus|Larry|Leo|Luis|Manuel|"
    "Martin|Matthew|Michael|Michel|Miguel|Mohammed|Nicholas|Oscar|Patrick|Paul|Pedro|Peter|Philippe|Pierre|Richard|Robert|Ronald|Ryan|Samuel|Scott|Simon|Stefan|"
    "Stephen|Steven|Thomas|Timothy|Tom|Victor|William|Wolfgang|Александр|Алексей|Андрей|Антон|Борис|Виктор|Владимир|Денис|Дмитрий|Иван|Лев|Максим|Михаил|Николай|Олег|Павел|Роман|Сергей"
)
NAME = r"\p{Lu}\p{Ll}+"
TITLE = rf"(?:{MEN}|{WOMEN}|Dr|Prof)\.? "
LABEL = r"(?:(?:(?:Full |First |Last )?[Nn]ame|Nom|Nombre|Имя|Contact|Attn|Patient|Author|Signed): |Dear |Contact )"
# What follows a label without being a name.
NO_NAME = (
    r"(?:All|Board|Center|Centre|Colleagues?|Committee|Customers?|Department|Details|Editors?|Everyone|Form|Friends?|God|Guests?|Hiring|Info|Information|Ladies|Lens|Madam|"
    r"Members?|Our|Page|Parents|Person|Readers?|Recruiter|Sales|Santa|Sirs?|Students?|Support|Team|The|This|Us|Valued|Your?)(?!\p{L})"
)
LED = rf"(?:{LABEL}(?:{TITLE})?|{TITLE})"  # what stands before a name and stays
PERSON = rf"(?:{LED}(?!{NO_NAME})(?:{NAME}[ -])?{NAME}|(?:{KNOWN_WOMEN}|{KNOWN_MEN}) (?:\p{{Lu}}\. |{NAME} (?=\p{{Lu}}\p{{Ll}}))?{NAME})"
FOUND = rf"(?<![\p{{L}}\p{{N}}])(?:{EMAIL}|{SECRET}|{LONG_ADDRESS}|{ADDRESS}|{ACCOUNT}|{CARD}|{SOCIAL}|{PHONE}|{PERSON})"

# Given names that replace given names, by gender and script.
GIVEN = {
    ("m", "latin"): ["Adam", "Bruno", "David", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Paul", "Simon", "Victor"],
    ("f", "latin"): ["Alice", "Clara", "Diana", "Emma", "Helena", "Julia", "Laura", "Maria", "Nora", "Olivia", "Sara", "Vera"],
    ("m", "cyrillic"): ["Антон", "Борис", "Виктор", "Денис", "Иван", "Лев", "Максим", "Олег", "Павел", "Роман"],
    ("f", "cyrillic"): ["Алла", "Вера", "Дарья", "Елена", "Инна", "Лариса", "Мария", "Нина", "Ольга", "Софья"],
}
HEX = "0123456789abcdef"
SAME_LENGTH = 3  # draws in an entity's own length; each later one is a character longer
# What the 16 values of a key stream stand for, by kind of character.
STREAMS = {
    r"[0-9]": "0123456789012345",
    r"[aeiouyà-æè-ïò-öù-ý]": "aeiouaeioaeiouae",
    r"[a-zß-ÿ]": "bcdfghklmnprstvz",
    r"[аеиоуыэюяё]": "аеиоуаеиоаеиоуае",
    r"[а-я]": "бвгдзклмнпрстфхш",
    r"\p{L}": "bcdfghklmnprstvz",
    r"\p{N}": "0123456789012345",
}


def disguised(value: Column, stream: Column) -> Column:
    """The value with each letter and digit replaced by one of its kind, script and case.

    ``stream`` holds 128 hexadecimal digits; other characters stay.
    """

    def replaced(char: Column, place: Column) -> Column:
        key = F.substr(stream, F.pmod(place, F.lit(128)) + 1, F.lit(1))
        out = char
        for kind, letters in reversed(STREAMS.items()):
            out = F.when(F.lower(char).rlike(kind), F.translate(key, HEX, letters)).otherwise(out)
        return F.when(char != F.lower(char), F.upper(out)).otherwise(out)

    return F.when(F.length(value) > 0, F.array_join(F.transform(F.split(value, ""), replaced), "")).otherwise("")


def secret_parts(entity: Column) -> tuple[Column, Column]:
    """The name before a secret (``token = "``; empty for a bare one) and the secret itself."""
    name = F.regexp_extract(entity, r"^(?i:[a-z_-]+)\s{0,3}[=:]\s{0,3}[\"']?", 0)
    return name, F.substr(entity, F.length(name) + 1)


def identity(entity: Column) -> Column:
    """What tells entities apart: the value in lower case; for persons the family name."""
    _, secret = secret_parts(entity)
    return F.lower(F.when(entity.rlike(rf"^{PERSON}$"), F.regexp_extract(entity, r"(\p{L}+)$", 1)).otherwise(secret))


def person_parts(entity: Column) -> tuple[Column, Column, Column]:
    """A person's title or label, given name (either may be empty) and gender, f or m."""
    title = F.regexp_extract(entity, rf"^{LED}", 0)
    given = F.regexp_extract(F.substr(entity, F.length(title) + 1), r"^(\p{L}+)[ -]", 1)
    woman = title.rlike(rf"(?:^| )(?:{WOMEN})\.? $") | (~title.rlike(rf"(?:^| )(?:{MEN})\.? $") & given.rlike(f"^(?:{KNOWN_WOMEN})$"))
    man = title.rlike(rf"(?:^| )(?:{MEN})\.? $") | given.rlike(f"^(?:{KNOWN_MEN})$")
    drawn = F.when(F.pmod(F.xxhash64(F.lower(given)), F.lit(2)) == 0, "f").otherwise("m")
    return title, given, F.when(woman, "f").when(man, "m").otherwise(drawn)


def given_identity(entity: Column) -> Column:
    """What tells given names apart; null for entities without one."""
    _, given, gender = person_parts(entity)
    return F.when(entity.rlike(rf"^{PERSON}$") & (given != ""), F.concat_ws(" ", F.lit("given"), gender, F.lower(given)))


def given_surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """A given name of the same gender and script; from the second attempt on, a double name, as there are more of these."""
    _, given, gender = person_parts(entity)
    stream = F.sha2(F.concat_ws("|", F.lit(key), F.lower(given), F.when(attempt > 0, attempt.cast("string"))).cast("binary"), 512)
    pick = lambda names: F.get(F.array(*map(F.lit, names)), F.conv(F.substr(stream, F.lit(1), F.lit(6)), 16, 10).cast("int") % len(names))
    script = lambda sex: F.when(given.rlike(r"\p{IsCyrillic}"), pick(GIVEN[sex, "cyrillic"])).otherwise(pick(GIVEN[sex, "latin"]))
    second = disguised(F.rpad(given, F.greatest(F.length(given), F.lit(6)) + attempt, F.lower(given)), stream)
    return F.concat(F.when(gender == "f", script("f")).otherwise(script("m")), F.when(attempt > 0, F.concat(F.lit("-"), second)).otherwise(""))


def surrogate(entity: Column, key: str, attempt: Column, given_attempt: Column | None = None) -> Column:
    """The replacement of an entity; the same one wherever key, entity and attempt are the same.

    Few values are as short as ``+100``, and all may be taken: late attempts give
    longer ones, so that some attempt is free however many entities there are.
    """
    draw = lambda *parts: F.sha2(F.concat_ws("|", F.lit(key), *parts).cast("binary"), 512)
    return bound(draw(identity(entity), attempt.cast("string")), lambda stream: replacement(
        entity, stream, draw, F.greatest(attempt - SAME_LENGTH, F.lit(0)), given_surrogate(entity, key, F.lit(0) if given_attempt is None else given_attempt)
    ))


def replacement(entity: Column, stream: Column, draw: Callable[..., Column], more: Column, first: Column) -> Column:
    """The surrogate of an entity from its key stream, by kind, with ``more`` characters than the entity; ``first`` replaces a given name."""
    longer = lambda value: F.concat(value, F.repeat(F.lit("0"), more))
    name, secret = secret_parts(entity)
    number = lambda i: F.conv(F.substr(stream, F.lit(2 * i + 1), F.lit(2)), 16, 10)
    host = F.lower(F.substring_index(entity, "@", -1))
    email = F.concat(disguised(longer(F.substring_index(entity, "@", 1)), stream), F.lit("@"), F.substr(draw(host), F.lit(1), F.lit(8)), F.lit(".example"))
    # 240.0.0.0/4 is reserved: no real host has such an address.
    address = F.concat_ws(".", (F.lit(240) + number(0).cast("int") % 16).cast("string"), number(1), number(2), number(3))
    # 2001:db8::/32 is reserved for examples, and has room when the other is full.
    long_address = F.concat_ws(":", F.lit("2001:db8"), *(F.substr(stream, F.lit(4 * i + 1), F.lit(4)) for i in range(6)))
    family = F.regexp_extract(entity, r"(\p{L}+)$", 1)
    title, given, _ = person_parts(entity)
    # Short family names are drawn out, as few others have their length.
    person = F.concat(title, F.when(given != "", F.concat(first, F.lit(" "))).otherwise(""), disguised(F.rpad(family, F.greatest(F.length(family), F.lit(7)) + more, F.lower(family)), stream))
    code = F.regexp_extract(entity, r"^(?:\+\d{1,3}(?=[ .-])|[A-Z]{2})", 0)  # phone and account numbers keep their country
    size = F.length(secret) + more
    whole = F.ceil(size / F.lit(128)).cast("int")  # hexadecimal secrets stay hexadecimal
    return (
        F.when(entity.rlike(rf"^{EMAIL}$"), email)
        .when(entity.rlike(rf"^{ADDRESS}$"), F.when(more > 0, long_address).otherwise(address))
        .when(entity.rlike(rf"^{LONG_ADDRESS}$"), long_address)
        .when(entity.rlike(rf"^{PERSON}$"), person)
        .when(entity.rlike(rf"^(?:\+|{ACCOUNT}$)"), F.concat(code, disguised(longer(F.substr(entity, F.length(code) + 1)), stream)))
        .when(secret.rlike(r"^[0-9a-f]*[a-f][0-9a-f]*$"), F.concat(name, F.substr(F.repeat(stream, whole), F.lit(1), size)))
        .otherwise(F.concat(name, disguised(longer(secret), stream)))
    )


def repeated_draws(docs: DataFrame, key: str) -> DataFrame:
    """The entities whose first surrogate is taken, with the attempt that is free: (entity, attempt).

    A surrogate is taken if another entity has it or if it occurs in the texts.
    ``docs`` has ``found``, the entities of a text.
    """
    seen = docs.select(F.explode(F.array_distinct("found")).alias("example"))
    # A person counts twice: by the family name, and by the given name that tells relatives apart.
    parts = F.array_compact(F.array(identity(F.col("example")), given_identity(F.col("example"))))
    drawn = seen.select("example", F.posexplode(parts).alias("part", "entity")).groupBy("entity", "part").agg(F.min("example").alias("example"))

    def draw(example: Column, attempt: Column) -> Column:
        given = F.concat(F.lit("drawn given "), F.lower(given_surrogate(example, key, attempt)))
        return F.when(F.col("part") > 0, given).otherwise(identity(surrogate(example, key, attempt)))

    drawn = stored(drawn.withColumn("attempt", F.lit(0)).withColumn("drawn", draw(F.col("example"), F.col("attempt"))), "surrogates")
    while True:
        order = Window.partitionBy("drawn").orderBy("attempt", "entity")
        real = drawn.select(F.col("entity").alias("drawn"), F.lit(True).alias("real"))
        judged = drawn.withColumn("place", F.row_number().over(order)).join(real, "drawn", "left")
        taken = (F.col("place") > 1) | F.col("real").isNotNull()
        if judged.where(taken).isEmpty():
            return drawn.where("attempt > 0").select("entity", "attempt")
        again = judged.withColumn("attempt", F.col("attempt") + F.when(taken, 1).otherwise(0)).select("entity", "part", "example", "attempt", F.when(~taken, F.col("drawn")).alias("drawn"))
        drawn = stored(again.withColumn("drawn", F.coalesce("drawn", draw(F.col("example"), F.col("attempt")))), "surrogates")


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Every document with personal data in its text replaced by surrogates.

    Found are email, IPv4 and IPv6 addresses, phone, card, bank account (IBAN)
    and social security numbers, secrets, and persons named with a title, after a
    label such as ``Name:`` or ``Dear``, or by a common given name.  ``key`` is the secret that fixes the surrogates:
    one entity gets the same surrogate in all documents and letter cases, two
    entities get different ones, and none gets a value that occurs in the
    texts, however long they are.  Surrogates keep kind, format, script, case and a person's gender.
    Persons with one family name keep one, and are told apart by their given names.

    Columns: doc (struct of all input columns, whatever their names, the text
    replaced) and replaced (how many entities).  A null text stays null; rows
    with equal texts are treated alike; an empty table gives an empty one.
    """
    content = F.col(f"doc.{text}")
    rows = docs.select(F.struct("*").alias("doc")).withColumn("found", F.regexp_extract_all(content, F.lit(FOUND), F.lit(0)))
    again = repeated_draws(rows.where(F.size("found") > 0).select("found"), key)
    attempt = given_attempt = lambda entity: F.lit(0)
    if not again.isEmpty():
        # For each text that holds such entities, their attempts; looked up by the text's hash.
        held = rows.where(F.size("found") > 0).select(F.xxhash64(content).alias("of"), F.explode(F.array_distinct(F.concat(F.transform("found", identity), F.array_compact(F.transform("found", given_identity))))).alias("entity"))
        held = held.distinct().join(again, "entity").groupBy("of").agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("attempts"))
        rows = rows.join(stored(held, "attempts"), F.xxhash64(content) == F.col("of"), "left")
        attempt = lambda entity: F.coalesce(F.element_at("attempts", identity(entity)), F.lit(0))
        given_attempt = lambda entity: F.coalesce(F.element_at("attempts", given_identity(entity)), F.lit(0))
    between = F.split(content, FOUND, -1)
    pieces = F.zip_with(
        between, "found", lambda plain, entity: F.concat(plain, F.coalesce(surrogate(entity, key, attempt(entity), given_attempt(entity)), F.lit("")))
    )
    replaced = F.when(F.size("found") > 0, F.array_join(pieces, "")).otherwise(content)
    return rows.select(
        F.col("doc").withField(text, replaced).alias("doc"), F.greatest(F.size("found"), F.lit(0)).alias("replaced")
    )
