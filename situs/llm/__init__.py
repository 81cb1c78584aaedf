"""Operations on large text corpora for training data, one module each.

Every operator takes DataFrames and returns a DataFrame; ``queries`` has one
function per operator over a folder of stored tables. No other part of the
package imports these modules.
"""
