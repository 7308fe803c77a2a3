"""Writers: pipe-delimited finding files, period staging and the findings history."""
