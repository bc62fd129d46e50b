"""Data quality reports for delivered files, raw values and cleaned films."""
