"""Reports for finance, courier operations, restaurants and the loyalty programme."""
