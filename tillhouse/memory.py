"""Utilities for releasing freed memory to the operating system."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_TRIM_INTERVAL_SECONDS = 2.0


@contextmanager
def released_memory(spark: SparkSession) -> Iterator[None]:
    """Trim unused native memory in this process and its JVM while a block runs many jobs.

    Code compilation and result transfers allocate off-heap memory. Once freed, the C allocator
    retains it in arenas, each shared by a few threads, which garbage collection cannot reclaim.
    Both processes are trimmed on entry and exit, and the JVM is also trimmed periodically, as with
    the startup option ``-XX:TrimNativeHeapInterval``. JVM trimming is skipped if unsupported.
    """
    stop_event = Event()

    def trim_periodically() -> None:
        while _trim_jvm_memory(spark) and not stop_event.wait(_TRIM_INTERVAL_SECONDS):
            pass

    _trim_python_memory()
    trim_thread = Thread(target=trim_periodically, name="tillhouse-memory", daemon=True)
    trim_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        trim_thread.join()
        _trim_jvm_memory(spark)
        _trim_python_memory()


def _trim_python_memory() -> None:
    pa.default_memory_pool().release_unused()
    # The system pool wraps the C allocator, which NumPy also uses.
    pa.system_memory_pool().release_unused()


def _trim_jvm_memory(spark: SparkSession) -> bool:
    """Run the JVM command ``System.trim_native_heap`` and return whether it succeeded."""
    try:
        lang = spark._jvm.java.lang
        management = spark._jvm.javax.management
        arguments = spark.sparkContext._gateway.new_array(lang.Object, 4)
        arguments[0] = management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        # Py4J cannot access the implementing class, so look up the method on the interface.
        methods = lang.Class.forName("javax.management.MBeanServer").getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        invoke_method.invoke(
            lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
    except Py4JError as error:
        log.debug("the JVM keeps its freed memory: %s", error)
        return False
    return True
