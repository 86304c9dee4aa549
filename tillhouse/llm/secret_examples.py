"""Synthetic labelled findings to bootstrap the secret classifier until reviewed findings exist.

Every value is generated from hashes of the row number; none is or was a real credential. In the
templates below, `{kind count}` expands to `count` random characters, dictionary words or syllables
from `ALPHABETS[kind]`. A trailing `+` allows up to twice as many.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.secret_scan import COMMON_WORDS, candidates

SYLLABLES = [
    consonant + vowel for consonant in ("", *"bdklmnrst", "th") for vowel in "aeiou"
]
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "digit": string.digits,
    "lower": string.ascii_lowercase + string.digits,
    "UPPER": string.ascii_uppercase + string.digits,
    "any": string.ascii_letters + string.digits,
    "base": string.ascii_letters + string.digits + "+/",
    "sign": "!#%*@^",
    "word": COMMON_WORDS,
    "Word": [word.title() for word in COMMON_WORDS],
    "WORD": [word.upper() for word in COMMON_WORDS],
    "sound": SYLLABLES,
    "SOUND": [syllable.upper() for syllable in SYLLABLES],
}

# Values whose format identifies them as secrets in any context.
VENDOR_TOKEN_TEMPLATES = (
    "AKIA{UPPER 16}",
    "AIza{any 35}",
    "ghp_{any 36}",
    "glpat-{any 20}",
    "hf_{any 34}",
    "sk-{any 32+}",
    "sk_live_{any 24}",
    "xoxb-{digit 12}-{digit 12}-{any 24}",
    "SG.{any 22}.{any 43}",
    "{digit 10}:AA{any 33}",
    "https://hooks.slack.com/services/T{UPPER 8}/B{UPPER 10}/{any 24}",
    "eyJ{any 17+}.eyJ{any 40+}.{any 43}",
    "-----BEGIN RSA PRIVATE KEY-----\n{base 64}\n{base 64}\n-----END RSA PRIVATE KEY-----",
    "-----BEGIN PRIVATE KEY-----\n{base 32+}\n-----END PRIVATE KEY-----",
)
# Values that are secret or benign depending on the name they are assigned to.
GENERIC_TOKEN_TEMPLATES = (
    "{hex 32}",
    "{hex 40}",
    "{hex 64}",
    "{HEX 24+}",
    "{any 16+}",
    "{any 32+}",
    "{lower 20+}",
    "{base 40}",
    "{base 43}=",
    "{hex 8}-{hex 4}-{hex 4}-{hex 4}-{hex 12}",
)
PASSWORD_TEMPLATES = (
    "{any 8+}",
    "{any 4+}{sign 1}{any 4+}",
    "{SOUND 1}{sound 2+}{digit 2+}{sign 1}",
)
PLACEHOLDER_TEMPLATES = (
    "your_{word 1}_key_here",
    "YOUR_{WORD 1}_{WORD 1}",
    "<{word 1}-{word 1}>",
    "${WORD 1}_{WORD 1}",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "00000000000000000000000000000000",
    "********",
    "changeme",
    "[SECRET]",
    "AKIA{UPPER 9}EXAMPLE",
    "{word 1}.{word 1}.{WORD 1}_{WORD 1}",
    "{word 1}_{word 1}()",
    "{digit 4}-{digit 2}-{digit 2}T{digit 2}:{digit 2}:{digit 2}Z",
    "{word 1+}",
    "{sound 3+}",
)
IDENTIFIER_TEMPLATES = (
    "{word 1}{Word 3+}",
    "{Word 3+}{digit 1}",
    "{WORD 1}_{WORD 1}_{WORD 2}",
    "{word 1}-{word 1}-{sound 3}-{digit 4}",
    "{word 1}/{sound 3}/{word 1}/v{digit 1}/{Word 2}",
    "{SOUND 8+}",
    "{digit 16}",
    "{digit 4}-{digit 4}-{digit 4}-{digit 4}",
    "{digit 4}-{digit 2}-{digit 2}T{digit 6}Z",
    "{digit 3}.{digit 2}.{digit 3}.{digit 1+}",
    "{sound 3+}.{digit 2}@{sound 3}.com",
)

# Context templates. The tilde marks where the value is inserted.
CREDENTIAL_CONTEXTS = (
    'token = "~"',
    "api_key = '~'",
    "{WORD 1}_SECRET=~",
    "export {WORD 1}_TOKEN=~",
    '"{word 1}_secret": "~",',
    "password: ~",
    'PASSWORD = "~"',
    "{word 1}_access_key = ~",
    "Authorization: Bearer ~",
    "https://{sound 3}.com/{word 1}?access_token=~&page=2",
    "postgres://{word 1}:~@{sound 3}.net/{word 1}",
    "the key is ~",
    "{word 1} --password ~",
    'setPassword("~");',
)
NON_SECRET_CONTEXTS = (
    "commit ~",
    "sha256: ~",
    'checksum = "~"',
    '"{word 1}_id": "~",',
    "MD5=~",
    'etag: "~"',
    "revision = '~'",
    "public_key = ~",
    "https://{sound 3}.org/{word 1}?id=~",
)
NEUTRAL_CONTEXTS = (
    "~",
    "~",
    "{sound 2+} ~,",
    "(~)",
    '"~"',
    "~!!",
    "{sound 3}: ~",
    '{sound 3} = "~"',
)

PATHS = (
    "",
    "{sound 3}{digit 1}",
    "src/{word 1}.py",
    "{word 1}/config.yaml",
    "deploy/.env",
)
SAMPLE_PATHS = (
    "README.md",
    "docs/{word 1}.html",
    "tests/{word 1}.py",
    "package-lock.json",
)

# Each case is (is_secret, values, contexts, paths). Real keys also leak into sample files.
CASES = (
    (
        True,
        VENDOR_TOKEN_TEMPLATES,
        CREDENTIAL_CONTEXTS + NEUTRAL_CONTEXTS,
        PATHS + SAMPLE_PATHS,
    ),
    (True, GENERIC_TOKEN_TEMPLATES, CREDENTIAL_CONTEXTS, PATHS + SAMPLE_PATHS[:1]),
    (
        True,
        GENERIC_TOKEN_TEMPLATES + 3 * PASSWORD_TEMPLATES,
        CREDENTIAL_CONTEXTS,
        PATHS,
    ),
    (False, PLACEHOLDER_TEMPLATES, CREDENTIAL_CONTEXTS, PATHS + 2 * SAMPLE_PATHS),
    (
        False,
        GENERIC_TOKEN_TEMPLATES,
        NON_SECRET_CONTEXTS + NEUTRAL_CONTEXTS,
        PATHS + SAMPLE_PATHS,
    ),
    (
        False,
        IDENTIFIER_TEMPLATES,
        NON_SECRET_CONTEXTS + 2 * NEUTRAL_CONTEXTS,
        PATHS + SAMPLE_PATHS,
    ),
)


def generate_synthetic_findings(spark: SparkSession, n_lines: int = 6000) -> DataFrame:
    """Generate `n_lines` synthetic lines and return labelled candidates for `fit_secret_forest`."""
    case_index = F.col("id") % len(CASES)
    labels, *template_groups = zip(*CASES)
    value, context, path = (
        _choose_by_hash(
            F.array(*map(_to_array_literal, templates_by_case))[case_index], F.lit(salt)
        )
        for salt, templates_by_case in enumerate(template_groups)
    )
    text = F.concat(
        F.lit("{sound 1+} {sound 2+} "), context, F.lit(" {sound 1+} {sound 2+}")
    )
    template_columns = {"planted": value, "text": text, "path": path}
    templates = spark.range(n_lines).withColumns(template_columns)
    rendered = templates.withColumns(
        {name: _render_template(name) for name in template_columns}
    )
    lines = rendered.withColumn("text", F.replace("text", F.lit("~"), "planted"))
    is_secret = F.lit(list(labels))[case_index] & F.col("value").contains(
        F.col("planted")
    )
    candidates_df = candidates(lines, "id", "planted", "path")
    return candidates_df.select(
        "value", "before", "after", "path", is_secret.alias("is_secret")
    )


def _render_template(column_name: str) -> Column:
    alphabets = F.create_map(
        *(
            part
            for k, v in ALPHABETS.items()
            for part in (F.lit(k), _to_array_literal(v))
        )
    )

    def render_segment(segment: Column, index: Column) -> Column:
        min_count = F.regexp_extract(segment, r"\d+", 0).cast("int")
        seed = F.xxhash64("id", F.lit(column_name), index)
        extra_count = F.when(
            segment.endswith("+"), F.pmod(seed, min_count + 1)
        ).otherwise(0)
        choices = alphabets[F.substring_index(segment, " ", 1)]
        sampled = F.transform(
            F.sequence(F.lit(1), min_count + extra_count),
            lambda n: _choose_by_hash(choices, seed, n),
        )
        return F.when(index % 2 == 1, F.array_join(sampled, "")).otherwise(segment)

    return F.array_join(F.transform(F.split(column_name, "[{}]"), render_segment), "")


def _to_array_literal(choices: Sequence[str]) -> Column:
    return F.split(F.lit("\t".join(choices)), "\t")


def _choose_by_hash(choices: Column, *salts: Column) -> Column:
    return choices[F.pmod(F.xxhash64(*salts, "id"), F.size(choices))]
