from hashlib import sha256

from lakeloom.llm.chat import chat_digests, format_chats, learnt_texts, read_turns

# Conversations made up for the test; some hold control strings.
ODD = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_sep|>", "[\\\\/INST][[INST]", "", "é𝔘\n", "<|im_start|>user<|im_sep|>hi", "a\\", "<"]
TURNS = [(1, n, role, text) for n, (role, text) in enumerate(zip(["system", "user", "assistant", "assistant", "user", "user", "assistant", "x<|im_sep|>", "user"], ODD, strict=True))]
TURNS += [(2, 1, "assistant", None), (2, 0, None, "b"), (2, 0, None, "a"), (2, None, "user", "first"), (2, 1, "assistant", None), (3, 5, "user", "long " * 50_000)]


def test_turns_read_back_as_they_were(spark):
    table = spark.createDataFrame([(*t, "x") for t in reversed(TURNS)], "conv_id bigint, turn bigint, role string, text string, formatted string")
    digests = {r.conv_id: r for r in chat_digests(table).collect()}
    for r in format_chats(table).select("*", read_turns("formatted").alias("turns"), learnt_texts("formatted", "mask").alias("learnt")).collect():
        own = sorted((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in TURNS if t[0] == r.conv_id)
        assert [(t.role, t.text) for t in r.turns] == [t[1:] for t in own]
        assert r.learnt == [text for _, role, text in own if role == "assistant"]
        assert sum(part.length for part in r.mask) == len(r.formatted)
        digest = digests[r.conv_id]
        assert digest.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for _, role, text in own).encode()).hexdigest()
        assert (digest.n_turns, digest.loss_chars, digest.formatted_chars) == (len(own), len("".join(r.learnt)), len(r.formatted))


def test_neighbours_of_one_role_share_a_message(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id bigint, turn bigint, role string, text string")
    assert format_chats(rows).first().formatted == "<|im_start|>user<|im_sep|>a<|im_sep|>b<|im_end|><|im_start|>assistant<|im_sep|>c<|im_end|>"
    assert format_chats(rows.limit(0)).count() == 0
