import pyarrow as pa

from riskframe.llm.words import WordBatch


def test_word_segmentation_handles_unicode_scripts_and_text_boundaries():
    texts = ["Dr. Émile ran 1,250.5km", "", "...", "हिन्दी 日本x", "end"]
    words = WordBatch.of(pa.array(texts))
    decoded_words = [
        "".join(map(chr, words.characters[start:end]))
        for start, end in zip(words.starts, words.ends)
    ]
    assert decoded_words == [
        "Dr",
        "Émile",
        "ran",
        "1,250.5",
        "km",
        "हिन्दी",
        "日",
        "本",
        "x",
        "end",
    ]
    assert words.bounds.tolist() == [0, 5, 5, 5, 9, 10]
    assert words.are_numbers().nonzero()[0].tolist() == [3]
    assert words.are_capitalised().nonzero()[0].tolist() == [0, 1]


def test_hashes_ignore_case_and_position():
    words = WordBatch.of(pa.array(["Élan élans", "x " * 1_100_000 + "ÉLAN"]))
    assert (
        words.hashes()[0]
        == words.hashes()[-1]
        == words.hashes(letters=4)[1]
        != words.hashes()[1]
    )
