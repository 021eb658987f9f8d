"""DataFrame-to-DataFrame operators: conversion, validation, merging, reports."""
