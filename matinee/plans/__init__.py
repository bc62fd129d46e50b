"""End-to-end pipelines that move data through the lake's landing, raw and curated zones."""
