"""Column expressions shared by the jobs: text, numbers, periods, codes, cities, labels."""
