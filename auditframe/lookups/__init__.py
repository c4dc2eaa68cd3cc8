"""Short lookup queries for common audit questions.

Each takes a SparkSession and a directory of input tables, and reads the tables it needs in full.
"""
