import pandas as pd

from mediaperf.llm.__main__ import main


def test_pack_command_reads_phrases_output(spark, tiny_dir, output):
    main(
        [
            "phrases",
            f"--documents={tiny_dir}/documents.parquet",
            f"--output={output}/deduplicated",
        ]
    )
    main(["pack", f"--documents={output}/deduplicated", f"--output={output}/sequences"])
    sequences = pd.read_parquet(f"{output}/sequences")
    assert sequences.ids.map(len).max() == 4 * 1024 and sequences.n_tokens.mean() > 950


def test_lines_command_reads_extracted_documents_and_applies_options(
    spark, tiny_dir, output
):
    main(["extract", f"--pages={tiny_dir}/pages.parquet", f"--output={output}/raw"])
    main(
        [
            "lines",
            f"--documents={output}/raw",
            "--min-pages=2",
            f"--output={output}/strict",
        ]
    )
    main(
        [
            "lines",
            f"--documents={output}/raw",
            "--max-share=1",
            f"--output={output}/lenient",
        ]
    )
    raw, strict, lenient = (
        pd.read_parquet(f"{output}/{name}") for name in ("raw", "strict", "lenient")
    )
    assert list(strict.columns[:5]) == list(
        pd.read_parquet(f"{tiny_dir}/documents.parquet").columns
    )
    assert (
        raw.source.nunique() > 1
        and strict.n_chars.sum() < lenient.n_chars.sum() == raw.n_chars.sum()
    )
