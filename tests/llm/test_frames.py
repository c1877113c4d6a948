from threading import Event

import pyarrow as pa

from regionrisk.llm.frames import run_kernel


def test_kernel_receives_size_limited_chunks_in_order():
    batches = iter(
        [
            pa.array(["aa", None, "b" * 50, "cc", "dd", "ee"]),
            pa.array([], pa.string()),
            pa.array(["f"]),
        ]
    )
    assert list(run_kernel(pa.Array.to_pylist, batches, 6)) == [
        ["aa", None],
        ["b" * 50],
        ["cc", "dd"],
        ["ee"],
        ["f"],
    ]


def test_input_is_prefetched_while_output_is_blocked():
    input_exhausted = Event()

    def generate_batches():
        yield from (pa.array([letter]) for letter in "abc")
        input_exhausted.set()

    results = run_kernel(pa.Array.to_pylist, generate_batches(), 10, patience=0.01)
    assert next(results) == ["a"]
    assert input_exhausted.wait(30)
    assert list(results) == [["b"], ["c"]]
