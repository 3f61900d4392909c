"""Readers and writers for Parquet tables, CSV files, folder trees and image files."""
