"""Template-based training data for the entity tagger. All names, places and numbers are synthetic.

Names and ordinary words are sampled from the same syllables, so the tagger can learn only from context and word shape.
A person is introduced once with a cue. Other mentions have no cue and look just like mentions of places, so only skip
edges can distinguish the two.
"""

from random import Random
from string import Formatter, ascii_uppercase, digits

Span = tuple[str, int, int]

# Cue words by role, in English, German, French and Spanish. The tagger uses the role as a feature, never the word.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof sir herr frau monsieur madame mme mlle señor señora sra".split(),
    "greeting": "dear hello hi lieber liebe hallo chère bonjour estimado estimada hola".split(),
    "closing": "regards sincerely thanks grüße cordialement saludos atentamente".split(),
    "role": "patient customer author applicant employee attn kunde client cliente".split(),
    "name": "name surname nom nombre".split(),
    "copula": "is ist est es".split(),
    "street_after": "street road avenue lane drive boulevard straße weg platz".split(),
    "street_before": "rue calle avenida".split(),
    "document": "ssn passport iban dni account licence reisepass passeport pasaporte".split(),
    "numbered": "number nr id nummer numéro número".split(),
    "body": "team all world everyone university company inc ltd gmbh".split(),
    "function": "the a an of in on at to and for with from by it this that we i der die das le la les de el y".split(),
}

PROSE_TEMPLATES = (
    "{words}.",
    "{words} {words}.",
    "{words}, {words}.",
    "{words}!",
    "{words} | {words}.",
)
INTRODUCTION_TEMPLATES = (
    "{words} {Title}. {person} {words}.",
    "{words} {Title} {person} {words}.",
    "{Title}. {person} {words}.",
    "{words} {Title} {person}.",
    "{Greeting} {person},\n{words}.",
    "{Greeting} {person}, {words}.",
    "{Greeting} {Title}. {person},",
    "{Closing},\n{person}\n",
    "{Closing}, {person}.",
    "{Role}: {person}\n",
    "{Name}: {person}, {words}.",
    "{words} {name} {copula} {person} {words}.",
    "{words} {name} {copula} {person}.",
    "{words} {mailbox} {words}.",
    "{words} {mailbox} {Word} {words}.",
)
MENTION_TEMPLATES = (
    "{words} {who} {words}.",
    "{words} {who}.",
    "{words}, {who} {words}.",
    "{who} {words}.",
    "{words} {who}, {words}.",
)
DETAIL_TEMPLATES = (
    "{words} {address} {words}.",
    "{words} {address}, {Word}.",
    "{words} {address}.",
    "{words} {document} {identifier} {words}.",
    "{words} {document} {numbered} {identifier}.",
    "{words} {document} {numbered} {copula} {identifier} {words}.",
    "{words} {document} {copula} {identifier}.",
    "{DOCUMENT}: {identifier}\n",
    "{Document} {numbered}: {identifier}, {words}.",
)
DISTRACTOR_TEMPLATES = (
    "{words} {number} {words}.",
    "{words} {number}.",
    "{number} {Word} {words}.",
    "{words} {number} {Word} {words}.",
    "{Word} {numbered} {number} {words}.",
    "{words} {code} {words}.",
    "{words} = '{code}' {words}.",
    "{words}={code}.",
    "{code} {words}.",
    "{words} {Word} {Body} {words}.",
    "{words} {Word} {Word} {words}.",
    "{words} {Word} {words}.",
    "{words} {copula} {Word} {words}.",
    "{Greeting} {Body}, {words}.",
    "{Greeting} {Role}, {words}.",
    "{words} {role}. {Word} {words}.",
    "{words} {name}. {Word} {words}.",
    "{Closing}. {Word} {words}.",
    "{Greeting}! {Word} {words}.",
    "{words} {street_after} {words} {document} {words}.",
    "{WORDS}.",
    "{WORDS}! {WORDS}, {WORDS}!",
    "{Word}.",
    "{Word} | {words} | {Word} | {Word}\n",
    "{Word}: {Word} {words}\n",
)
PLACEHOLDER_LABELS = {
    "person": "name",
    "address": "address",
    "identifier": "identifier",
}


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate texts with labelled spans for names, addresses and identifiers."""
    return [_ExampleGenerator(Random(f"{seed}-{i}")).document() for i in range(count)]


class _ExampleGenerator:
    def __init__(self, random: Random):
        self.random = random
        self.text = ""
        self.spans = []
        self.vocabulary = [self._word() for _ in range(random.choice([8, 30, 100]))]

    def document(self) -> tuple[str, list[Span]]:
        choice = self.random.choice
        randint = self.random.randint
        sentences = [(choice(PROSE_TEMPLATES), {}) for _ in range(choice([4, 15, 70]))]
        sentences += [(choice(DISTRACTOR_TEMPLATES), {}) for _ in range(randint(1, 6))]
        sentences += [(choice(DETAIL_TEMPLATES), {}) for _ in range(randint(0, 2))]
        for is_person in self.random.choices([True, False], [2, 3], k=randint(2, 5)):
            first_name = self._word().title()
            last_name = self._word().title()
            with_initial = f"{first_name} {choice(ascii_uppercase)}. {last_name}"
            variants = choice(
                [
                    [last_name],
                    [f"{first_name} {last_name}", first_name, last_name],
                    [with_initial, last_name],
                ]
            )
            templates = (
                [template.replace("who", "person") for template in MENTION_TEMPLATES]
                if is_person
                else MENTION_TEMPLATES
            )
            if is_person:
                email = f"{first_name}.{last_name}@{self._word()}.example".lower()
                sentences.append(
                    (
                        choice(INTRODUCTION_TEMPLATES),
                        {"person": variants[0], "mailbox": email},
                    )
                )
            for _ in range(choice([1, 1, 2, 3, 9]) - is_person):
                mention = choice(variants) + choice(["", "", "", "", "s"])
                sentences.append(
                    (choice(templates), {"person": mention, "who": mention})
                )
        for template, substitutions in self.random.sample(sentences, len(sentences)):
            self._write(template, substitutions)
        return self.text, self.spans

    def _write(self, template: str, substitutions: dict[str, str]) -> None:
        for position, (literal, placeholder, _, _) in enumerate(
            Formatter().parse(template)
        ):
            self.text += literal
            if placeholder:
                value = substitutions.get(placeholder) or self._fill(
                    placeholder.lower()
                )
                if placeholder in PLACEHOLDER_LABELS:
                    self.spans.append(
                        (
                            PLACEHOLDER_LABELS[placeholder],
                            len(self.text),
                            len(self.text) + len(value),
                        )
                    )
                elif placeholder == "mailbox":
                    self.spans.append(
                        ("name", len(self.text), len(self.text) + value.index("@"))
                    )
                if placeholder.isupper():
                    value = value.upper()
                self.text += (
                    value[0].upper() + value[1:]
                    if placeholder[0].isupper() or not position
                    else value
                )
        self.text += "" if self.text.endswith("\n") else self.random.choice("  \n")

    def _fill(self, placeholder: str) -> str:
        choice = self.random.choice
        randint = self.random.randint
        match placeholder:
            case "words":
                word_lists = self.vocabulary, CUE_WORDS["function"], CUE_WORDS["copula"]
                return " ".join(
                    map(
                        choice,
                        self.random.choices(word_lists, [12, 7, 1], k=randint(1, 5)),
                    )
                )
            case "word":
                return self._word()
            case "number":
                return self._characters("9" * choice([1, 2, 3, 4, 4, 6, 9]))
            case "code" | "identifier":
                return self._characters(
                    choice(
                        [
                            "999-99-9999",
                            "A9999999",
                            "999999999",
                            "AA99999999999999999999",
                        ]
                    )
                )
            case "address":
                house_number = randint(1, choice([20, 300, 3000]))
                street = self._word().title()
                prefix = choice(CUE_WORDS["street_before"]).title()
                suffix = choice(CUE_WORDS["street_after"]).title()
                streets = f"{street} {suffix}", f"{prefix} {street}"
                variants = [
                    *(f"{house_number} {name}" for name in streets),
                    *(f"{name} {house_number}" for name in streets),
                ]
                return choice(
                    [
                        *variants,
                        f"{house_number} {street} {self._word().title()} {suffix}",
                    ]
                )
        return choice(CUE_WORDS[placeholder])

    def _word(self) -> str:
        return self._characters(
            "cv" * self.random.randint(1, 3) + self.random.choice(["c", "cv"])
        )

    def _characters(self, pattern: str) -> str:
        charsets = {
            "9": digits,
            "A": ascii_uppercase,
            "c": "bdfgklmnprstvz",
            "v": "aeiou",
        }
        return "".join(
            self.random.choice(charsets.get(symbol, symbol)) for symbol in pattern
        )
