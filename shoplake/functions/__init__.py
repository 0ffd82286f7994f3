"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from shoplake.functions.columns import *
