"""Jobs for used-car data: landing files in three formats and the dealer listings feed."""
