"""Token tables: ids equal to the tokenizers library's, also while the tables start anew."""

import random

from tokenizers import Tokenizer

from rillet.llm.tokens import TextEncoder, tokenizer_file

NAME = "byte_bpe_50k.json"


def test_random_texts_with_a_small_table():
    rng = random.Random(7)
    encoder, library = TextEncoder(tokenizer_file(NAME), 50), Tokenizer.from_file(tokenizer_file(NAME))
    # Made up for the test: letters, contractions, marks, blanks and wide characters; every other text is ASCII alone.
    plain, wide = " \n\t\v\f\rstremABCabc    019.,!?-_'\x1c", " \n\r'stremABCabc    019.,!?-_éßñÿµªあ漢😀\x1c"
    for n in range(5000):
        text = "".join(rng.choices(wide if n % 2 else plain, k=rng.randrange(60)))
        assert memoryview(encoder.ids(text)).cast("I").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
