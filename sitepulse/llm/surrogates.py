"""Replace personal data by made-up data of the same type and look.

E-mail addresses, phone, card and account numbers, IP addresses and personal names
are found by their form, names also by the words around them. Each is replaced by a surrogate that depends only on a
secret key and on the entity:

* the same person or number gets the same surrogate in every document, in any case
  of letters and any grouping of digits, so references still fit together;
* different entities of one form get different surrogates. Characters are exchanged
  within their own group (digits, vowels and consonants of a script) by a rule that
  can be undone with the key, so two entities can't meet. First names are exchanged
  within the names of their gender and script, and no other name gets one of them.
  All found entities are checked, and any that meet all the same get new surrogates;
* later mentions of a person by one name get that name's surrogate;
* length, punctuation and capital letters are kept, and valid card and account numbers stay valid.

Scripts without capital letters don't show where a name is. There a title or a phrase such
as "my name is" has to stand beside it.

No table of entities is needed to replace them, so documents are handled independently.
"""

from __future__ import annotations

import hashlib
import hmac
import random
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.batches import map_rows, read_documents
from sitepulse.llm.remembered import Remembered
from sitepulse.session import new_run_dir

#: First names by script and gender, and titles that tell a gender or none.
FIRST_NAMES = {
    ("latin", "f"): """Anna Maria Julia Laura Sofia Emma Clara Lucia Marie Sarah Elena Carmen Ingrid Helga Claire
        Camille Isabel Mary Linda Susan Karen Alice Martha Petra Emily Olivia Ava Isabella Sophia Mia Charlotte Amelia
        Harper Evelyn Abigail Elizabeth Ella Scarlett Victoria Madison Chloe Penelope Layla Zoey Nora Lily Eleanor Hannah
        Lillian Addison Aubrey Ellie Stella Natalie Zoe Leah Hazel Violet Aurora Savannah Audrey Brooklyn Bella Lucy
        Patricia Jennifer Barbara Jessica Nancy Lisa Betty Margaret Sandra Ashley Kimberly Donna Michelle Carol Amanda
        Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha
        Katherine Christine Debra Rachel Carolyn Janet Catherine Heather Diane Ruth Julie Joyce Virginia Kelly Lauren
        Christina Joan Judith Megan Andrea Cheryl Jacqueline Teresa Gloria Ann Anne Kathryn Sara Janice Jean Doris Julie
        Ana Lucía María Sofía Valentina Camila Ximena Rosa Pilar Dolores Mercedes Beatriz Consuelo Inés Raquel Rocío
        Silvia Alicia Marta Cristina Francisca Antonia Josefa Juana Yolanda Sophie Chantal Nathalie Isabelle Sylvie
        Françoise Monique Valérie Céline Élodie Aurélie Amélie Juliette Manon Léa Inès Jeanne Hélène Brigitte Sabine
        Ursula Monika Renate Gisela Heike Birgit Katrin Anja Claudia Silke Ulrike Greta Frieda Johanna Lena Leonie Lea
        Priya Fatima Aisha Mei Yuki Leila Amina Ngozi Giulia Chiara Francesca Paola Agnieszka Katarzyna Zofia""".split(),
    ("latin", "m"): """John James Robert Michael David Thomas Peter Paul Carlos Juan Pedro Miguel Hans Karl Jürgen Pierre
        Jacques Louis Henri William George Frank Martin Stefan Liam Noah Oliver Elijah Lucas Mason Logan Alexander Ethan
        Jacob Benjamin Aiden Henry Joseph Jackson Samuel Sebastian Matthew Luke Jack Owen Gabriel Anthony Isaac Dylan
        Nathan Caleb Ryan Adrian Christian Jonathan Aaron Charles Josiah Hunter Connor Eli Jeremiah Cameron Adam Richard
        Christopher Daniel Donald Steven Andrew Kenneth Joshua Kevin Brian Edward Ronald Timothy Jason Jeffrey Gary
        Nicholas Eric Stephen Larry Justin Scott Brandon Gregory Raymond Patrick Dennis Jerry Tyler Jose Douglas Zachary
        Kyle Walter Harold Jeremy Keith Roger Gerald Terry Sean Arthur Austin Lawrence Jesse Bryan Joe Jordan Billy Bruce
        Albert Willie Alan Ralph Roy Eugene Randy Vincent Russell Philip Bobby Johnny Bradley Tom Tim Mike Steve Dave
        José Javier Antonio Francisco Manuel Alejandro Fernando Jorge Luis Rafael Sergio Alberto Diego Andrés Pablo
        Álvaro Raúl Enrique Ramón Vicente Ignacio Jesús Jean-Pierre François Philippe Alain Michel Bernard Christophe
        Nicolas Laurent Julien Olivier Antoine Guillaume Mathieu Étienne Gérard René Luc Hugo Wolfgang Klaus Dieter Uwe
        Heinz Günter Helmut Gerhard Werner Manfred Rainer Andreas Matthias Markus Tobias Florian Felix Lukas Jonas Leon
        Fritz Otto Ahmed Mohammed Muhammad Ali Omar Hassan Raj Arjun Wei Hiroshi Kenji Giovanni Marco Luca Matteo
        Giuseppe Piotr Krzysztof Tomasz Lars Sven Erik Björn""".split(),
    ("cyrillic", "f"): """Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Юлия Дарья Екатерина Анастасия Людмила
        Галина Марина Валентина Нина Ксения Полина Алина Вера Лариса Тамара Софья Надежда Любовь""".split(),
    ("cyrillic", "m"): """Иван Сергей Алексей Дмитрий Андрей Михаил Николай Павел Юрий Олег Александр Владимир Евгений
        Виктор Игорь Максим Роман Денис Антон Артём Кирилл Борис Константин Пётр Григорий Фёдор Василий Илья""".split(),
    ("arabic", "f"): "فاطمة عائشة مريم زينب خديجة سارة ليلى نور هدى أمينة سلمى ريم دينا رانيا".split(),
    ("arabic", "m"): "محمد أحمد علي حسن حسين عمر خالد يوسف إبراهيم محمود مصطفى سعيد كريم طارق سامي".split(),
    # Chinese names begin with the family's.
    ("han", "family"): list("王李张刘陈杨黄赵周吴徐孙马胡朱郭何罗高林郑梁谢宋唐许邓冯韩曹曾彭萧蔡潘田董袁于余叶蒋杜苏魏程吕"
                              "丁沈任姚卢傅钟姜崔谭廖范汪陆金石戴贾韦夏邱方侯邹熊孟秦白江阎薛尹段雷黎史龙陶贺顾毛郝龚邵万钱严武"),
}
TITLES = "Mrs Mr Ms Miss Dr Prof Herrn Herr Frau Señora Señor Sra Sr Madame Monsieur Mme г-жа г-н".split()
#: Words before and after a name of any kind.
BEFORE = ["name is", "named", "called", "Dear", "Regards,", "regards,", "signed by", "written by", "interview with", "me llamo",
          "se llama", "Estimado", "Estimada", "m'appelle", "s'appelle", "Cher", "Chère", "heiße", "heißt", "Name ist", "Liebe",
          "Lieber", "зовут", "Уважаемый", "Уважаемая"]
AFTER = re.compile(r"""(?:,[ ]\d\d(?=,)|,?[ ](?:said|says|wrote|writes|told|asked|replied|explained|added|was[ ]born|lives|lived|works|
    worked|died|married|dijo|escribió|nació|vive|trabaja|a[ ]dit|a[ ]écrit|est[ ]née?|habite|travaille|sagte|sagt|schrieb|wohnt|
    arbeitet|wurde[ ]geboren|сказала?|написала?|родил(?:ся|ась)|живёт))\b""", re.VERBOSE)

#: Words before and after Chinese names, before Arabic ones, and what continues an Arabic name.
HAN_BEFORE, HAN_AFTER = "我叫 名叫 叫做 姓名： 姓名: 署名".split(), "先生|女士|小姐|太太|教授|博士|医生|老师|同学|经理"
ARABIC_BEFORE = "السيدة|السيد|الدكتورة|الدكتور|الأستاذة|الأستاذ|الشيخ|اسمي|اسمه|اسمها|يدعى|تدعى"
ARABIC_LINKS = "بن|بنت|ابن|أبو|عبد"
#: Words that make a place or an institution of a name, before and after it.
PLACE_BEFORE = frozenset("San Santa Saint St Fort Port Lake Mount Cape New Los Las Rio Villa".split())
THING_AFTER = frozenset("""Island Islands Street Road Avenue Square River Lake Bay Beach County City Park Bridge Airport Station Valley
    Mountain Hospital School College University Church Museum Library Foundation Institute Prize Award Act Inc Ltd Company Group""".split())
#: Months that are names too, and what tells that the month is meant.
MONTHS = frozenset("April May June August Mai Juni Juli Abril Mayo Junio Julio Avril Juin Augustus".split())
DATE_BEFORE = re.compile(r"(?i)(?:\d(?:st|nd|rd|th|\.)?|\b(?:in|on|of|since|until|till|by|from|to|last|next|this|early|late|mid|during|before|"
                         r"after|im|ab|bis|seit|en|de|desde|hasta|depuis|fin|début))[ -]$")
DATE_AFTER = re.compile(r",?[ ]\d")
#: Dialling codes of one and two digits; all others have three.
COUNTRY_CODE = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3}")

# Characters common in Chinese given names; others are exchanged among themselves.
HAN_GIVEN = "伟芳娜秀英敏静丽强磊军洋勇艳杰娟涛明超兰霞平刚桂玉华红建国文小志海晓春梅宇浩雪婷佳思雨欣子怡博俊"
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäöüëï", "аеиоуыэюя",
             "бвгджзклмнпрстфхцчшщ", "بتثجحخدذرزسشصضطظعغفقكلمنهي", "اوأإآىة", HAN_GIVEN,
             "".join(letter for letter in map(chr, range(0x4E00, 0x9FA6)) if letter not in HAN_GIVEN))
GROUPS = {letter: (group, at) for group in ALPHABETS for at, letter in enumerate(group)}

CAPITAL = r"[^\W\d_a-zа-яß-ÿ]"
SURNAME = rf"(?:{CAPITAL}[^\W\d_]+(?:[-'’][^\W\d_]+)*)"
NO_NAMES = "Sir Sirs Madam Customer Customers Friend Friends Colleague Colleagues Team All Everyone".split()  # after Dear
NOT_TITLED = rf"(?!(?:{'|'.join(TITLES + NO_NAMES)})\b)"
HAN_FAMILY = "".join(FIRST_NAMES["han", "family"])
EMAIL = r"(?P<email>[\w.+%-]+@[\w-]+(?:\.[\w-]+)+)"
#: Entities begin where a word or number does, Chinese names also within a run of letters. This and the kind of the first
#: character are asked first, since most places in a text begin none. ``entities_in`` adds addresses right behind an entity.
ENTITIES = re.compile(rf"""(?:(?<!\w)|(?=[{HAN_FAMILY}]))(?:
    (?<![\w.+%-]){EMAIL}
    |(?=[\d+(])(?:(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)
        |(?<![\w.,-])(?P<card>\d{{4}}(?P<gap>[ -]?)\d{{4}}(?P=gap)\d{{4}}(?P=gap)\d{{1,7}})(?![\w-]|[.,]\d)
        |(?<!\w)(?P<ssn>\d{{3}}-\d{{2}}-\d{{4}})(?![\w-])
        |(?<![\w.,+])(?P<phone>\+\d{{1,3}}[ .-]?(?:\(\d{{1,5}}\)[ .-]?)?\d{{2,5}}(?:[ .-]?\d{{2,5}}){{1,4}}
            |\(\d{{3}}\)[ ]?\d{{3}}-\d{{4}}|\d{{3}}-\d{{3}}-\d{{4}})(?![\w-]))
    |(?<![\w+])(?P<iban>[A-Z]{{2}}\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{3,7}}(?:[ ]?[A-Z0-9]{{1,3}})?)(?!\w)
    |\b(?:(?:{"|".join(TITLES)})\b\.?|{"|".join(map(re.escape, BEFORE))})[ ](?P<titled>{NOT_TITLED}{SURNAME}(?:[ ]{SURNAME}){{0,2}})
    |(?=[{HAN_FAMILY}])(?:(?:{"|".join(f"(?<={words})" for words in HAN_BEFORE)})
            (?P<han>[{HAN_FAMILY}][\u4e00-\u9fff]{{1,2}})(?![\u4e00-\u9fff])
        |(?P<family>[{HAN_FAMILY}][\u4e00-\u9fff]{{0,2}}?)(?={HAN_AFTER}))
    |\b(?:{ARABIC_BEFORE})[ ](?P<arabic>[\u0621-\u064a]+(?:[ ](?:{ARABIC_LINKS})[ ][\u0621-\u064a]+|[ ]ال[\u0621-\u064a]+)*)
    |\b(?={CAPITAL})(?P<named>{NOT_TITLED}{SURNAME}(?:[ ]{NOT_TITLED}{SURNAME}){{1,3}})\b)""", re.VERBOSE)
STARTS_WITH_EMAIL = re.compile(EMAIL)
LISTED = frozenset(name for names in FIRST_NAMES.values() for name in names)


def entities_in(text: str) -> Iterator[re.Match]:
    """Matches of ``ENTITIES`` from left to right; an e-mail address may also begin right behind another entity."""
    at = 0
    while match := STARTS_WITH_EMAIL.match(text, at) or ENTITIES.search(text, at):
        yield match
        at = match.end()


def person_in(words: str, after: str) -> str:
    """The name at the end of some capitalized words: from a first name on, or all of them if ``after`` tells of a person."""
    parts = words.split(" ")
    if parts[-1] in THING_AFTER:
        return ""
    start = next((at for at, part in enumerate(parts[:-1]) if part.capitalize() in LISTED), None)
    if start and parts[start - 1] in PLACE_BEFORE:
        return ""
    return " ".join(parts[start:]) if start is not None else words if AFTER.match(after) else ""


def luhn(digits: str) -> int:
    """The check sum of a card number; 0 for a valid one."""
    return sum(sum(divmod(int(d) * 2, 10)) if at % 2 else int(d) for at, d in enumerate(reversed(digits))) % 10


def account_check(country: str, account: str) -> int:
    """The check digits that an account number of a country should have."""
    return 98 - int("".join(str(int(letter, 36)) for letter in f"{account}{country}00")) % 97


def plain(kind: str, entity: str) -> str:
    """An entity without what may differ between its mentions: the case of letters and the grouping of digits."""
    return re.sub(r"[\W_]", "", entity).lower() if kind in ("iban", "card", "phone", "ssn") else entity.lower()


def is_month(text: str, start: int, end: int) -> bool:
    """Whether a word that is also a name is used as a month there."""
    return text[start:end] in MONTHS and bool(DATE_BEFORE.search(text, max(0, start - 12), start) or DATE_AFTER.match(text, end))


class Surrogates:
    """Makes surrogates with a secret key."""

    def __init__(self, key: bytes, moved: dict[str, int] | None = None):
        """``moved`` has the marks of entities whose surrogate was taken, and how often."""
        self.key, self.moved = key, moved or {}
        self.names = {}
        for (script, gender), names in FIRST_NAMES.items():
            mixed = sorted(set(names))
            random.Random(hmac.new(key, f"{script} {gender}".encode(), hashlib.sha256).digest()).shuffle(mixed)
            # each name stands for the next one in the key's order
            self.names |= {name: mixed[(at + 1) % len(mixed)] for at, name in enumerate(mixed)}
        self.made = Remembered(lambda entity: self.free(*entity), 100_000)

    def mark(self, kind: str, entity: str) -> str:
        """Stands for an entity where its clear text must not be kept."""
        return hmac.new(self.key, f"mark {kind} {plain(kind, entity)}".encode(), hashlib.sha256).hexdigest()

    def free(self, kind: str, entity: str) -> str:
        new = self.make(kind, entity)
        for _ in range(self.moved.get(self.mark(kind, entity), 0) if self.moved else 0):
            new = self.make(kind, new)
        return new

    def exchanged(self, text: str, purpose: str) -> str:
        """Exchange each letter and digit within its group, keeping capitals.

        A character moves by a step that depends on all characters before it. A pass in
        each direction makes every character depend on all others. Each pass can be
        undone from its start, so different texts stay different.
        """
        low = [letter.lower() if letter.lower() in GROUPS else letter for letter in text]
        for turn in range(2):
            state = hmac.new(self.key, f"{purpose} {turn} {len(text)}".encode(), hashlib.sha256).digest()
            for at, letter in enumerate(low):
                group, place = GROUPS.get(letter, ("", 0))
                if group:
                    low[at] = group[(place + int.from_bytes(state[:4], "big")) % len(group)]
                state = hashlib.sha256(state + letter.encode()).digest()
            low.reverse()
        return "".join(new.upper() if old != old.lower() else new for new, old in zip(low, text, strict=True))

    def make(self, kind: str, entity: str) -> str:
        if kind == "email":
            name, _, host = entity.partition("@")
            site, dot, zone = host.rpartition(".")
            return f"{self.exchanged(name, kind)}@{self.exchanged(site, 'host')}{dot}{zone}"
        if kind == "ip":
            number = 0
            for part in entity.split("."):
                number = number << 8 | int(part)
            return self.address(number)
        if kind == "card":
            digits = re.sub(r"\D", "", entity)
            body = self.exchanged(digits[:-1], kind)
            # the last digit keeps its distance from the right check digit
            last = next(d for d in "0123456789" if luhn(body + d) == luhn(digits))
            return self.filled(entity, body + last)
        if kind == "phone" and entity.startswith("+"):
            digits = re.sub(r"\D", "", entity)
            country = COUNTRY_CODE.match(digits)[0]
            return self.filled(entity, country + self.exchanged(digits[len(country):], kind))
        if kind == "iban":
            country, check, account = entity[:2], entity[2:4], re.sub(r"\s", "", entity[4:])
            new = self.exchanged(account, kind)
            # the check digits keep their distance from the right ones
            apart = int(check) - account_check(country, account)
            return self.filled(entity, f"{country}{(account_check(country, new) - 2 + apart) % 97 + 2:02d}{new}")
        if kind in ("titled", "named", "arabic"):
            return " ".join(map(self.name, entity.split(" ")))
        if kind in ("han", "family"):
            return self.names[entity[0]] + self.exchanged(entity[1:], "name")
        return self.filled(entity, self.exchanged(re.sub(r"\D", "", entity), kind))

    def name(self, word: str) -> str:
        """The surrogate for one word of a name."""
        if word in ARABIC_LINKS.split("|"):
            return word
        if word.startswith("ال") and len(word) > 4:  # the article stays
            return "ال" + self.exchanged(word[2:], "name")
        return self._name(word)

    def _name(self, word: str) -> str:
        """Listed first names stand for each other; other names are exchanged until they are none of these."""
        if listed := self.names.get(word) or self.names.get(word.capitalize()):
            return listed.upper() if word.isupper() else listed
        new = self.exchanged(word, "name")
        while new.capitalize() in self.names:
            new = self.exchanged(new, "name")
        return new

    def address(self, number: int) -> str:
        """Exchange an IP address by mixing its halves; this too can be undone."""
        high, low = number >> 16, number & 0xFFFF
        for turn in range(4):
            mixed = hmac.new(self.key, f"ip {turn} {low}".encode(), hashlib.sha256).digest()
            high, low = low, high ^ int.from_bytes(mixed[:2], "big")
        return ".".join(str(part) for part in (high >> 8, high & 255, low >> 8, low & 255))

    @staticmethod
    def filled(form: str, new: str) -> str:
        """``form`` with its letters and digits replaced in order."""
        left = iter(new)
        return re.sub(r"[^\W_]", lambda _: next(left), form)

    def replace(self, text: str | None) -> tuple[str | None, list[tuple[str, str, str]]]:
        """The text with surrogates, and ``(kind, entity, surrogate)`` for each place."""
        places, names, people = [], set(), set()
        for match in entities_in(text or ""):
            kind = match.lastgroup if match.lastgroup != "gap" else "card"
            entity, end = match[kind], match.end(kind)
            if kind == "named":
                entity = person_in(entity, text[end:end + 20])
            if entity:
                places.append((end - len(entity), end, kind, entity))
            if entity and kind in ("titled", "named"):
                names.update(entity.split(" "))
            elif kind in ("han", "family") and len(entity) > 1:
                people.add(entity)
        if names:  # the same people are also mentioned by one name
            mention = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})\b")
            gaps = zip([0, *(end for _, end, *_ in places)], [*(start for start, *_ in places), len(text)], strict=True)
            places += [(match.start(), match.end(), "named", match[0]) for start, end in gaps
                       for match in mention.finditer(text, start, end) if not is_month(text, *match.span())]
            places.sort()
        if people:
            mention = re.compile("|".join(sorted(people, key=len, reverse=True)))
            gaps = zip([0, *(end for _, end, *_ in places)], [*(start for start, *_ in places), len(text)], strict=True)
            places += [(match.start(), match.end(), "han", match[0]) for start, end in gaps for match in mention.finditer(text, start, end)]
            places.sort()
        found = [(kind, entity, self.made[kind, entity]) for *_, kind, entity in places]
        if not found:
            return text, found
        pieces, at = [], 0
        for (start, end, *_), (*_, new) in zip(places, found, strict=True):
            pieces += [text[at:start], new]
            at = end
        return "".join([*pieces, text[at:]]), found


def _replaced(docs: DataFrame, key: bytes, moved: dict[str, int]) -> DataFrame:
    """``doc_id, text, replaced, found``; ``found`` has the entities' marks and their surrogates."""
    def make() -> Callable[..., tuple]:
        surrogates = Surrogates(key, moved)

        def row(doc_id, text):
            new, found = surrogates.replace(text)
            return doc_id, new, len(found), [
                {"kind": kind, "mark": surrogates.mark(kind, entity), "surrogate": plain(kind, made)} for kind, entity, made in set(found)]
        return row

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), make, f"doc_id {kind}, text string, replaced int, "
                    "found array<struct<kind:string,mark:string,surrogate:string>>")


def _collisions(replaced: DataFrame) -> DataFrame:
    found = replaced.select(F.inline("found")).distinct()
    return found.groupBy("kind", "surrogate").agg(F.sort_array(F.collect_set("mark")).alias("marks")).where(F.size("marks") > 1)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id, text, replaced`` for each document: the text with surrogates and their number.

    A null text stays null and an empty one empty. Texts without personal data stay as
    they are. Equal texts get equal results. Results are stored and all their entities
    checked; if two have one surrogate, one of them moves on to another.
    """
    moved: dict[str, int] = {}
    while True:
        folder = new_run_dir(docs.sparkSession, "surrogates")
        _replaced(docs, key, moved).write.parquet(folder)
        replaced = docs.sparkSession.read.parquet(folder)
        met = _collisions(replaced).collect()
        if not met:
            return replaced.drop("found")
        for mark in {mark for row in met for mark in row.marks[1:]}:
            moved[mark] = moved.get(mark, 0) + 1


def surrogate_collisions(docs: DataFrame, key: bytes) -> DataFrame:
    """``kind, surrogate, entities`` for surrogates that stand for more than one entity; none are expected."""
    return _collisions(_replaced(docs, key, {})).select("kind", "surrogate", F.size("marks").alias("entities"))


def pseudonymize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the personal data in all documents.

    The key comes from the session setting ``spark.sitepulse.surrogateKey``. Without
    it a fixed key is used: results can be repeated, but also undone by anyone.
    """
    key = spark.conf.get("spark.sitepulse.surrogateKey", "sitepulse")
    return replace_personal_data(read_documents(spark, tables_dir), key.encode())
