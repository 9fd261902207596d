"""Ready-made jobs over a small folder of tables, against what their columns mean."""

import hashlib
import zlib

from tokenizers import Tokenizer

from barlake.llm import jobs
from barlake.llm.tokens import WORD_FILE, encode_whole, tokenizer_path

# Made-up texts and credentials.
SHARED, OWN = "0a" * 16, "0b" * 16
TEXTS = [f"password = {OWN}", None, "", "½ ²", *(f"sample {k} digest {SHARED}" for k in range(24))]


def tables(spark, work_dir):
    rows = [(k, text, "en", f"s{k % 6}") for k, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{work_dir}/documents.parquet")
    return work_dir


def test_digests_of_files_and_secrets(spark, work_dir):
    folder, library = tables(spark, work_dir), Tokenizer.from_file(tokenizer_path(WORD_FILE))
    for row in jobs.token_id_files(spark, folder).collect():
        assert row.ids_crc32 == zlib.crc32(encode_whole(library, TEXTS[row.doc_id] or "") + b"\2\0\0\0")
    found = {row.doc_id: row for row in jobs.secret_findings(spark, folder).collect()}
    assert (found[0].n_assign, found[0].n_hex, found[0].n_copied, found[0].n_one_owner) == (1, 1, 0, 2)
    assert (found[4].n_assign, found[4].n_hex, found[4].n_copied, found[4].n_one_owner) == (0, 1, 1, 0)
    assert found[0].base_sha256 == hashlib.sha256(b"assign:0:43,hex:11:43").hexdigest()
    assert found[1].base_sha256 == found[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_languages_are_held_out_by_id(spark, work_dir):
    found = jobs.document_languages(spark, tables(spark, work_dir)).collect()
    assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in found)
    assert {row.doc_id for row in found if row.lang_pred == "und"} == {1, 2, 3}
