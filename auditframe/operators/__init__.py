"""Generic DataFrame operators, independent of claim, audit and workload logic."""
