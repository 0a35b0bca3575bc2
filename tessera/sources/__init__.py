"""Readers and writers: Parquet tables, CSV, JSON, workbooks, JDBC, file trees and saved models."""
