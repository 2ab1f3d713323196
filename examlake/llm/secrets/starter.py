"""Synthetic training data to bootstrap the model until a team has labelled enough of its own findings.

Every value comes from a seeded random generator. None is, or ever was, a working credential.
"""

import string
import uuid
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from examlake.llm.secrets.candidates import find_candidates
from examlake.llm.secrets.features import DICTIONARY

SECRET_NAMES = "password passwd pwd secret token api_key apiKey access_token client_secret secret_key db_pwd".split()
DIGEST_NAMES = "commit revision sha1 sha256 md5 checksum digest hash etag integrity trace_id request_id build".split()
ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
)
PRODUCTION_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/values.yaml",
    "src/settings.py",
    "scripts/backup.sh",
)
BENIGN_PATHS = (
    "README.md",
    "docs/tutorial.md",
    "tests/fixtures.py",
    ".env.example",
    "package-lock.json",
)

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"


class _SyntheticLineGenerator(Random):
    """Generates lines containing either a synthetic secret or a false positive."""

    def characters(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def words(self, min_words: int, max_words: int) -> list[str]:
        """Return dictionary words mixed with pronounceable pseudowords that simulate other languages."""
        return [
            self.choice(DICTIONARY) if self.random() < 0.6 else self.unknown_word()
            for _ in range(self.randint(min_words, max_words))
        ]

    def unknown_word(self) -> str:
        return "".join(
            self.choice("bcdfghlmnprst") + self.choice("aeiou")
            for _ in range(self.randint(2, 4))
        )

    def prose(self) -> str:
        return " ".join(
            self.choice((self.words(0, 5), [self.unknown_word() for _ in range(5)]))
        )

    def assignment(self, names: list[str], value: str) -> str:
        name = self.choice(names)
        return self.choice(ASSIGNMENT_TEMPLATES).format(
            self.choice((name, name.upper())), value
        )

    def random_value(self, min_length: int) -> str:
        return self.characters(
            self.choice((_HEX, _HEX, _HEX.upper(), _BASE62, _BASE64)), min_length, 64
        )

    def provider_key(self) -> str:
        prefix, alphabet, length = self.choice(
            (
                ("AKIA", string.ascii_uppercase + string.digits, 16),
                ("ASIA", string.ascii_uppercase + "234567", 16),
                ("ghp_", _BASE62, 36),
                ("glpat-", _BASE62, 20),
                (f"xoxb-{self.characters(string.digits, 12)}-", _BASE62, 24),
                ("sk_live_", _BASE62, 24),
                ("AIza", _BASE62, 35),
                (
                    f"eyJ{self.characters(_BASE62, 33)}.eyJ{self.characters(_BASE62, 40, 120)}.",
                    _BASE62,
                    43,
                ),
            )
        )
        return prefix + self.characters(alphabet, length)

    def password(self) -> str:
        memorable = f"{self.unknown_word().title()}{self.randint(10, 2030)}{self.choice('!#$*')}"
        generated = self.characters(
            self.choice((_BASE62 + "!#$%&*", _BASE62, _HEX, _HEX.upper())), 8, 24
        )
        return self.choice((memorable, generated, generated))

    def private_key(self) -> str:
        body = "\n".join(
            self.characters(_BASE64, 64) for _ in range(self.randint(1, 12))
        )
        label = f"{self.choice(('', 'RSA ', 'EC '))}PRIVATE KEY"
        return f"-----BEGIN {label}-----\n{body}\n-----END {label}-----"

    def placeholder(self) -> str:
        words = self.choices(DICTIONARY, k=self.randint(1, 3))
        env_var = "_".join(words).upper()
        return self.choice(
            (
                f"your_{'_'.join(words)}_here",
                f"<{'-'.join(words)}>",
                f"${{{env_var}}}",
                f"process.env.{env_var}",
                f"self.{'_'.join(words)}",
                f"get{''.join(map(str.title, words))}()",
                self.choice("xX*0") * self.randint(8, 40),
                self.choice((string.digits * 2, string.ascii_lowercase))[
                    : self.randint(6, 20)
                ],
                "".join(words),
                self.unknown_word(),
            )
        )

    def identifier(self) -> str:
        words = self.words(3, 6)
        number = self.randint(1, 2030)
        return self.choice(
            (
                words[0] + "".join(map(str.title, words[1:])),
                f"{'_'.join(words)}_v{number}",
                f"{'_'.join(words).upper()}_{number}",
                f"https://example.org/{number}/{'-'.join(words)}",
                f"/{'/'.join(words)}/{number}",
                str(uuid.UUID(int=self.getrandbits(128), version=4)),
                self.characters(string.digits, 20, 40),
                self.choice(
                    ("AKIA" + "X" * 16, "ghp_" + "x" * 36, "sk_live_" + "0" * 24)
                ),
            )
        )

    def url(self, password: str) -> str:
        return f"{self.choice(('postgres', 'mysql', 'https'))}://{self.choice(DICTIONARY)}:{password}@db.example.org"

    def secret_line(self) -> str:
        return self.choice(
            (
                lambda: self.assignment(SECRET_NAMES, self.random_value(16)),
                lambda: self.assignment(SECRET_NAMES, self.password()),
                lambda: self.assignment(SECRET_NAMES, self.provider_key()),
                lambda: self.choice(
                    (
                        f"Authorization: Bearer {self.random_value(24)}",
                        self.url(self.password()),
                    )
                ),
                lambda: (
                    self.provider_key() if self.random() < 0.7 else self.private_key()
                ),
                self.provider_key,
            )
        )()

    def harmless_line(self) -> str:
        return self.choice(
            (
                lambda: self.assignment(SECRET_NAMES, self.placeholder()),
                lambda: self.assignment(DIGEST_NAMES, self.random_value(32)),
                lambda: self.choice(
                    (
                        self.url(self.placeholder()),
                        self.characters(_HEX, self.choice((32, 40, 64))),
                    )
                ),
                self.identifier,
            )
        )()


def generate_starter_findings(
    spark: SparkSession, n_lines: int = 4000, seed: int = 0
) -> DataFrame:
    """Return labelled training findings from ``n_lines`` synthetic lines, half of which contain secrets."""
    generator = _SyntheticLineGenerator(seed)
    rows = []
    for i in range(n_lines):
        is_secret = i % 2 == 0
        line = generator.secret_line() if is_secret else generator.harmless_line()
        typical_paths = PRODUCTION_PATHS if is_secret else BENIGN_PATHS
        path = generator.choice(
            (
                "",
                "",
                generator.choice(typical_paths),
                generator.choice(PRODUCTION_PATHS + BENIGN_PATHS),
            )
        )
        candidates = find_candidates(
            f"{generator.prose()} {line} {generator.prose()}", path
        )
        rows += [
            candidate.finding._asdict() | {"is_secret": is_secret}
            for candidate in candidates
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
