"""Boosted trees and random forests trained for all stores at once, where MLlib would need one fit per store."""
