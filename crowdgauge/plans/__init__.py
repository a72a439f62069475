"""Lazy query plans that transform readings into the chart tables of each dashboard page.

Reordering a page's steps changes its results, because cleaning depends on which rows it receives.
"""
