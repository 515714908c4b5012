"""The jobs: cleaning, profiling, marts, analyses and dashboard reports."""
